-- Per program, course and year: distinct students and enrollments.
SELECT s.program_id, ce.course_id, t.year, count(DISTINCT ce.student_id) AS students, count(*) AS enrollments
FROM current_enrollments ce
JOIN students s ON s.student_id = ce.student_id
JOIN programs p ON p.program_id = s.program_id
JOIN terms t ON t.term_id = ce.term_id
GROUP BY s.program_id, ce.course_id, t.year
