-- Raw enrollment rows failing validation, with the first failing reason.
SELECT * FROM (
    SELECT e.student_id, e.offering_id, e.grade_id, e.credits, e.recorded_at, e.source,
           CASE WHEN o.offering_id IS NULL THEN 'unknown_offering'
                WHEN s.student_id IS NULL THEN 'unknown_student'
                WHEN e.grade_id IS NOT NULL AND g.grade_id IS NULL THEN 'unknown_grade'
           END AS reason
    FROM enrollments e
    LEFT JOIN offerings o ON o.offering_id = e.offering_id
    LEFT JOIN students s ON s.student_id = e.student_id
    LEFT JOIN grades g ON g.grade_id = e.grade_id
) q
WHERE reason IS NOT NULL
