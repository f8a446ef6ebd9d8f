-- Pairs whose posted grade (A to F) differs between raw record versions.
WITH p AS (SELECT DISTINCT student_id, offering_id, grade_id, recorded_at FROM enrollments
           WHERE grade_id BETWEEN 1 AND 8)
SELECT student_id, offering_id,
       arg_min(grade_id, (recorded_at, -grade_id)) AS first_grade_id,
       arg_max(grade_id, (recorded_at, grade_id)) AS last_grade_id,
       count(DISTINCT grade_id) - 1 AS changes,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM p GROUP BY student_id, offering_id HAVING count(DISTINCT grade_id) >= 2
