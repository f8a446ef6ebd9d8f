-- Rosters of Fall 2026 offerings.
SELECT ce.offering_id, ce.term_id, ce.section, c.course_number, c.course_title, ce.student_id,
       s.first_name, s.last_name, g.grade, ce.credits
FROM current_enrollments ce
JOIN terms t ON t.term_id = ce.term_id
JOIN students s ON s.student_id = ce.student_id
JOIN courses c ON c.course_id = ce.course_id
LEFT JOIN grades g ON g.grade_id = ce.grade_id
WHERE t.year = 2026 AND t.semester = 'Fall'
