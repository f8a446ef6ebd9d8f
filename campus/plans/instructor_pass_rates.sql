-- Per instructor with at least 30 posted grades: pass rate and mean points.
SELECT e.employee_id, count(*) AS graded,
       count(*) FILTER (WHERE g.quality_point >= 2.0) AS passed,
       count(*) FILTER (WHERE g.quality_point >= 2.0) / count(*) AS pass_rate,
       avg(g.quality_point) AS mean_points
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN employees e ON e.employee_id = ce.employee_id
WHERE ce.grade_id BETWEEN 1 AND 8
GROUP BY e.employee_id
HAVING count(*) >= 30
