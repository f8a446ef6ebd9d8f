WITH good AS (
    SELECT DISTINCT e.student_id, e.offering_id, e.grade_id, e.credits, e.recorded_at, e.source
    FROM enrollments e
    WHERE e.offering_id IN (SELECT offering_id FROM offerings) AND e.student_id IN (SELECT student_id FROM students)
      AND (e.grade_id IS NULL OR e.grade_id IN (SELECT grade_id FROM grades))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY student_id, offering_id, recorded_at
                                 ORDER BY grade_id DESC NULLS LAST, credits DESC NULLS LAST, source NULLS LAST) AS nth
    FROM good
)
SELECT student_id, offering_id, grade_id, credits, source, recorded_at AS valid_from,
       lead(recorded_at) OVER (PARTITION BY student_id, offering_id ORDER BY recorded_at) AS valid_to
FROM ranked WHERE nth = 1
