-- Per semester and student level (null when unknown): students.
SELECT t.year, t.semester, sl.student_level, count(DISTINCT ce.student_id) AS students
FROM current_enrollments ce
JOIN students s ON s.student_id = ce.student_id
LEFT JOIN student_levels sl ON sl.student_level_id = s.student_level_id
JOIN terms t ON t.term_id = ce.term_id
GROUP BY t.year, t.semester, sl.student_level
