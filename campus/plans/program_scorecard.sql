-- Per program and semester: headcount, mean of each student's peak running
-- GPA, probation count and students at 120 or more running credits.
WITH graded AS (
    SELECT ce.student_id, ce.offering_id, p.program, t.year, t.semester, t.start_date,
           g.quality_point, ce.credits
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    JOIN terms t ON t.term_id = ce.term_id
    WHERE ce.grade_id <> 9
      AND lower(regexp_replace(p.program, '\s+$', '')) NOT IN ('psychological science')
), running AS (
    SELECT program, student_id, year, semester,
           avg(quality_point) OVER w AS running_gpa,
           sum(credits) OVER w AS running_credits
    FROM graded
    WINDOW w AS (PARTITION BY student_id ORDER BY start_date NULLS FIRST, offering_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), per_semester AS (
    SELECT program, student_id, year, semester, max(running_gpa) AS gpa,
           max(running_credits) AS credits
    FROM running
    GROUP BY program, student_id, year, semester
)
SELECT program, count(DISTINCT student_id) AS student_count, avg(gpa) AS program_gpa,
       count(*) FILTER (WHERE gpa < 2.0) AS probation,
       count(*) FILTER (WHERE credits >= 120) AS graduates, semester, year
FROM per_semester
GROUP BY program, semester, year
ORDER BY semester, year
