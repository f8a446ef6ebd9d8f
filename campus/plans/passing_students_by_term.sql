-- Per term dates: distinct Computer Science and Data Science students with
-- C or better, and the band of the group's summed quality points.
WITH per_term AS (
    SELECT t.semester, t.year, t.start_date, t.end_date,
           sum(g.quality_point) AS points, count(DISTINCT ce.student_id) AS number_of_students
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    JOIN terms t ON t.term_id = ce.term_id
    WHERE g.grade IN ('A', 'B+', 'B', 'C+', 'C')
      AND lower(regexp_replace(p.program, '\s+$', '')) IN ('computer science', 'data science')
    GROUP BY t.semester, t.year, t.start_date, t.end_date
)
SELECT pt.semester, pt.year, pt.start_date, pt.end_date, b.classification, pt.number_of_students
FROM per_term pt
LEFT JOIN class_bands b ON pt.points >= b.min_credits AND pt.points <= b.max_credits
ORDER BY pt.start_date NULLS FIRST, pt.end_date NULLS FIRST
