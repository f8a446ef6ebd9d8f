-- Per course and term dates: pass/fail counts and percentages of graded
-- students of three programs in Mathematics & Computing Sciences courses.
SELECT DISTINCT course_title, subject_name, year, semester, start_date, end_date,
       pass, fail, pass * 100.0 / n AS pass_percent, fail * 100.0 / n AS fail_percent
FROM (
    SELECT c.course_id, c.course_title, sj.subject_name, t.year, t.semester, t.start_date, t.end_date,
           count(*) FILTER (WHERE g.quality_point >= 2.0) AS pass,
           count(*) FILTER (WHERE g.quality_point < 2.0) AS fail,
           count(*) AS n
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    JOIN courses c ON c.course_id = ce.course_id
    JOIN subjects sj ON sj.subject_id = c.subject_id
    JOIN departments d ON d.department_id = sj.department_id
    JOIN terms t ON t.term_id = ce.term_id
    WHERE ce.grade_id <> 9
      AND lower(regexp_replace(p.program, '\s+$', '')) IN ('computer science', 'data science', 'applied mathematics')
      AND lower(regexp_replace(d.department_description, '\s+$', '')) IN ('mathematics & computing sciences')
    GROUP BY c.course_id, c.course_title, sj.subject_name, t.year, t.semester, t.start_date, t.end_date
) grouped
ORDER BY start_date NULLS FIRST, end_date NULLS FIRST
