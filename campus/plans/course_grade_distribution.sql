-- Per course and grade text: enrollments and share of the course.
SELECT course_id, grade, n AS enrollments, n / sum(n) OVER (PARTITION BY course_id) AS share
FROM (
    SELECT ce.course_id, g.grade, count(*) AS n
    FROM current_enrollments ce JOIN grades g ON g.grade_id = ce.grade_id
    GROUP BY ce.course_id, g.grade
) x
