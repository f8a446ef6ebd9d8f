-- Per course department and year: posted grades, mean points, share of A.
SELECT d.department_id, t.year, count(*) AS graded, avg(g.quality_point) AS mean_points,
       count(*) FILTER (WHERE g.grade = 'A') / count(*) AS a_share
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN terms t ON t.term_id = ce.term_id
JOIN courses c ON c.course_id = ce.course_id
JOIN subjects sj ON sj.subject_id = c.subject_id
JOIN departments d ON d.department_id = sj.department_id
WHERE ce.grade_id BETWEEN 1 AND 8
GROUP BY d.department_id, t.year
