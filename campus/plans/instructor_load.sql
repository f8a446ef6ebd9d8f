-- Per instructor and semester: offerings, distinct courses, enrollments.
SELECT e.employee_id, e.first_name, e.last_name, t.year, t.semester,
       count(*) AS offerings, count(DISTINCT o.course_id) AS courses,
       coalesce(sum((SELECT count(*) FROM current_enrollments ce WHERE ce.offering_id = o.offering_id)), 0)::BIGINT AS students
FROM offerings o
JOIN employees e ON e.employee_id = o.employee_id
JOIN terms t ON t.term_id = o.term_id
GROUP BY e.employee_id, e.first_name, e.last_name, t.year, t.semester
