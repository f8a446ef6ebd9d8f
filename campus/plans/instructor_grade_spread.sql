-- Instructors of courses graded by two or more instructors: mean points
-- against the course mean.
WITH per AS (
    SELECT ce.course_id, ce.employee_id, count(*) AS graded, sum(g.quality_point) AS pts
    FROM current_enrollments ce JOIN grades g ON g.grade_id = ce.grade_id
    WHERE ce.grade_id BETWEEN 1 AND 8 AND ce.employee_id IS NOT NULL
    GROUP BY ce.course_id, ce.employee_id
), c AS (
    SELECT course_id, count(*) AS instructors, sum(pts) / sum(graded) AS course_mean FROM per GROUP BY course_id
)
SELECT per.course_id, per.employee_id, per.graded, per.pts / per.graded AS mean_points, c.course_mean,
       per.pts / per.graded - c.course_mean AS difference
FROM per JOIN c ON c.course_id = per.course_id WHERE c.instructors >= 2
