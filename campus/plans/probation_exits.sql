-- Terms below 2.0 GPA whose next term in term-id order is at or above it.
WITH per_term AS (
    SELECT ce.student_id, ce.term_id, s.first_name, s.middle_name, s.last_name,
           t.year, t.semester, t.start_date, t.end_date, avg(g.quality_point) AS gpa
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    JOIN departments d ON d.department_id = p.department_id
    JOIN terms t ON t.term_id = ce.term_id
    WHERE ce.grade_id <> 9
      AND lower(regexp_replace(d.department_description, '\s+$', '')) IN
          ('humanities & social sciences', 'mathematics & computing sciences')
    GROUP BY ce.student_id, ce.term_id, s.first_name, s.middle_name, s.last_name,
             t.year, t.semester, t.start_date, t.end_date
), paired AS (
    SELECT *, lead(term_id) OVER (PARTITION BY student_id ORDER BY term_id) AS next_term,
           lead(gpa) OVER (PARTITION BY student_id ORDER BY term_id) AS next_gpa
    FROM per_term
)
SELECT a.first_name, a.middle_name, a.last_name, a.year AS probation_year,
       a.semester AS probation_semester, b.year AS exit_year, b.semester AS exit_semester,
       a.next_gpa AS exit_gpa
FROM paired a
JOIN per_term b ON b.student_id = a.student_id AND b.term_id = a.next_term
WHERE a.gpa < 2.0 AND a.next_gpa >= 2.0
ORDER BY a.last_name, a.first_name, b.start_date NULLS FIRST, b.end_date NULLS FIRST
