-- Spring 2021 student-terms of two programs in eight closed GPA bands.
WITH per_term AS (
    SELECT ce.student_id, ce.term_id, t.year, t.semester, avg(g.quality_point) AS gpa
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    JOIN terms t ON t.term_id = ce.term_id
    JOIN courses c ON c.course_id = ce.course_id
    JOIN subjects sj ON sj.subject_id = c.subject_id
    JOIN departments d ON d.department_id = sj.department_id
    WHERE t.semester = 'Spring' AND t.year = 2021
      AND lower(regexp_replace(p.program, '\s+$', '')) IN ('computer science', 'data science')
    GROUP BY ce.student_id, ce.term_id, t.year, t.semester
)
SELECT year, semester,
       count(*) FILTER (WHERE gpa >= 4.0) AS a,
       count(*) FILTER (WHERE gpa BETWEEN 3.5 AND 3.99) AS b_plus,
       count(*) FILTER (WHERE gpa BETWEEN 3.0 AND 3.49) AS b,
       count(*) FILTER (WHERE gpa BETWEEN 2.5 AND 2.99) AS c_plus,
       count(*) FILTER (WHERE gpa BETWEEN 2.0 AND 2.49) AS c,
       count(*) FILTER (WHERE gpa BETWEEN 1.5 AND 1.99) AS d_plus,
       count(*) FILTER (WHERE gpa BETWEEN 1.0 AND 1.49) AS d,
       count(*) FILTER (WHERE gpa BETWEEN 0.0 AND 0.99) AS f
FROM per_term
GROUP BY year, semester
