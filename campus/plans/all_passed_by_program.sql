-- Per semester, program and class band: students whose posted grades that
-- semester are all C or better; band by earlier earned credits.
WITH sem AS (
    SELECT ce.student_id, p.program_id, p.program, t.year, t.semester,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS graded,
           count(*) FILTER (WHERE ce.grade_id BETWEEN 6 AND 8) AS below_c,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce JOIN terms t ON t.term_id = ce.term_id
    JOIN students s ON s.student_id = ce.student_id JOIN programs p ON p.program_id = s.program_id
    GROUP BY ALL
), before AS (
    SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) - earned AS credits FROM sem
)
SELECT b.year, b.semester, b.program_id, b.program, cb.classification, count(*) AS students
FROM before b LEFT JOIN class_bands cb ON b.credits BETWEEN cb.min_credits AND cb.max_credits
WHERE b.graded > 0 AND b.below_c = 0
GROUP BY ALL
