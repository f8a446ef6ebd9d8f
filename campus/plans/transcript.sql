-- Transcript rows of twenty students: every current enrollment joined to its
-- grade, student, level, program, term, course, subject and instructor.
SELECT DISTINCT ce.student_id, s.first_name, s.middle_name, s.last_name, t.semester, t.year,
       p.program, sj.subject, c.course_number, sl.student_level, c.course_title, g.grade,
       g.quality_point, t.start_date, t.end_date,
       em.first_name AS instructor_first_name, em.last_name AS instructor_last_name, ce.credits
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN students s ON s.student_id = ce.student_id
JOIN student_levels sl ON sl.student_level_id = s.student_level_id
JOIN programs p ON p.program_id = s.program_id
JOIN terms t ON t.term_id = ce.term_id
JOIN courses c ON c.course_id = ce.course_id
JOIN subjects sj ON sj.subject_id = c.subject_id
JOIN employees em ON em.employee_id = ce.employee_id
WHERE ce.student_id BETWEEN 100000000000 AND 100000000019
ORDER BY t.start_date NULLS FIRST, t.end_date NULLS FIRST
