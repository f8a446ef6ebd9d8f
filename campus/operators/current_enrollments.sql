-- Current enrollment table: validated raw rows, latest version per
-- (student_id, offering_id) by recorded_at, grade_id, credits (nulls
-- lowest), then smallest source. Carries the offering's columns.
SELECT student_id, offering_id, grade_id, credits, recorded_at, source,
       course_id, term_id, employee_id, section
FROM (
    SELECT f.*,
           row_number() OVER (
               PARTITION BY student_id, offering_id
               ORDER BY recorded_at DESC, grade_id DESC NULLS LAST,
                        credits DESC NULLS LAST, source ASC NULLS LAST) AS version_rank
    FROM (
        SELECT e.student_id, e.offering_id, e.grade_id, e.credits, e.recorded_at, e.source,
               o.course_id, o.term_id, o.employee_id, o.section
        FROM enrollments e
        JOIN offerings o ON o.offering_id = e.offering_id
        JOIN students s ON s.student_id = e.student_id
        LEFT JOIN grades g ON g.grade_id = e.grade_id
        WHERE e.grade_id IS NULL OR g.grade_id IS NOT NULL
    ) f
) v
WHERE version_rank = 1
