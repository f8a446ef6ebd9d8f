-- Students of Fall 2026 by program and class band, and those without a plan for Spring 2027.
WITH enrolled AS (
    SELECT DISTINCT ce.student_id FROM current_enrollments ce
    JOIN offerings o ON o.offering_id = ce.offering_id
    JOIN terms t ON t.term_id = o.term_id
    WHERE t.year = 2026 AND t.semester = 'Fall'
),
earned AS (
    SELECT student_id, coalesce(sum(credits) FILTER (WHERE grade_id BETWEEN 1 AND 7), 0) AS credits
    FROM current_enrollments GROUP BY student_id
)
SELECT s.program_id, b.classification, count(*) AS enrolled,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM planned_enrollments p WHERE p.student_id = e.student_id AND p.year = 2027
           AND p.semester = 'Spring' AND p.cancelled_at IS NULL)) AS unplanned
FROM enrolled e
JOIN students s ON s.student_id = e.student_id
JOIN earned n ON n.student_id = e.student_id
LEFT JOIN class_bands b ON n.credits BETWEEN b.min_credits AND b.max_credits
GROUP BY s.program_id, b.classification
