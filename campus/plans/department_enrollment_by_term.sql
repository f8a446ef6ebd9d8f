-- Per course department and semester: enrollments, students, credits.
SELECT d.department_id, d.department_description, t.year, t.semester, count(*) AS enrollments,
       count(DISTINCT ce.student_id) AS students, coalesce(sum(ce.credits), 0)::BIGINT AS credits_attempted
FROM current_enrollments ce
JOIN terms t ON t.term_id = ce.term_id
JOIN courses c ON c.course_id = ce.course_id
JOIN subjects sj ON sj.subject_id = c.subject_id
JOIN departments d ON d.department_id = sj.department_id
GROUP BY d.department_id, d.department_description, t.year, t.semester
