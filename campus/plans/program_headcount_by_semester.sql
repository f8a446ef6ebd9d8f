-- Per program (null when none) and semester: students and enrollments.
SELECT s.program_id, t.year, t.semester, count(DISTINCT ce.student_id) AS students, count(*) AS enrollments
FROM current_enrollments ce
JOIN students s ON s.student_id = ce.student_id
JOIN terms t ON t.term_id = ce.term_id
GROUP BY s.program_id, t.year, t.semester
