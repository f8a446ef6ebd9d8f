-- Student-terms with term GPA in [0, 2.0), students of two departments.
SELECT ce.term_id, ce.student_id, avg(g.quality_point) AS gpa, t.year, t.semester,
       s.first_name, s.last_name
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN students s ON s.student_id = ce.student_id
JOIN programs p ON p.program_id = s.program_id
JOIN departments d ON d.department_id = p.department_id
JOIN terms t ON t.term_id = ce.term_id
WHERE ce.grade_id <> 9
  AND lower(regexp_replace(d.department_description, '\s+$', '')) IN
      ('humanities & social sciences', 'mathematics & computing sciences')
GROUP BY ce.term_id, ce.student_id, t.year, t.semester, s.first_name, s.last_name
HAVING avg(g.quality_point) >= 0 AND avg(g.quality_point) < 2.0
