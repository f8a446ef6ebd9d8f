-- Course pairs taken by the same students in one semester, 25 or more in all.
WITH taken AS (
    SELECT DISTINCT ce.student_id, t.year, t.semester, ce.course_id
    FROM current_enrollments ce JOIN terms t ON t.term_id = ce.term_id
), per AS (
    SELECT a.course_id AS course_a, b.course_id AS course_b, a.year, a.semester,
           count(DISTINCT a.student_id) AS n
    FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.year = b.year
         AND a.semester = b.semester AND a.course_id < b.course_id
    GROUP BY a.course_id, b.course_id, a.year, a.semester
)
SELECT course_a, course_b, sum(n)::BIGINT AS students, count(*) AS semesters
FROM per GROUP BY course_a, course_b HAVING sum(n) >= 25
