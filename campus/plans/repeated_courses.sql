-- Student and course-title pairs with more than one current enrollment,
-- with independent minimum/maximum semester, end date and grade text.
SELECT ce.student_id, s.first_name, s.last_name,
       min(t.semester) AS initial_semester, min(t.end_date) AS initial_end_date,
       max(g.grade) FILTER (WHERE ce.grade_id <> 9) AS initial_grade,
       max(t.semester) AS final_semester, max(t.end_date) AS final_end_date,
       CASE WHEN max(t.end_date) = DATE '2026-12-18' THEN 'In Progress'
            ELSE min(g.grade) FILTER (WHERE ce.grade_id <> 9) END AS final_grade,
       c.course_title
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN students s ON s.student_id = ce.student_id
JOIN terms t ON t.term_id = ce.term_id
JOIN courses c ON c.course_id = ce.course_id
GROUP BY ce.student_id, s.first_name, s.last_name, c.course_title
HAVING count(*) > 1
ORDER BY s.first_name, c.course_title
