-- Per semester: students whose class band by earned credits differs before
-- and after the semester.
WITH sem AS (
    SELECT ce.student_id, t.year, t.semester,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce
    LEFT JOIN grades g ON g.grade_id = ce.grade_id
    JOIN terms t ON t.term_id = ce.term_id
    GROUP BY ce.student_id, t.year, t.semester
), cum AS (
    SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) AS after_credits
    FROM sem
), lab AS (
    SELECT c.year, c.semester, f.classification AS from_class, tc.classification AS to_class
    FROM cum c
    LEFT JOIN class_bands f ON c.after_credits - c.earned BETWEEN f.min_credits AND f.max_credits
    LEFT JOIN class_bands tc ON c.after_credits BETWEEN tc.min_credits AND tc.max_credits
)
SELECT year, semester, from_class, to_class, count(*) AS students
FROM lab
WHERE from_class IS DISTINCT FROM to_class
GROUP BY year, semester, from_class, to_class
