-- Entry cohorts by first enrolled semester: size, mean first-semester GPA,
-- members enrolled in the same semester of the next year.
WITH sem AS (
    SELECT ce.student_id, t.year, t.semester,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           avg(g.quality_point) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS gpa
    FROM current_enrollments ce
    LEFT JOIN grades g ON g.grade_id = ce.grade_id
    JOIN terms t ON t.term_id = ce.term_id
    GROUP BY ce.student_id, t.year, t.semester
), firsts AS (
    SELECT * FROM sem a WHERE idx = (SELECT min(idx) FROM sem b WHERE b.student_id = a.student_id)
)
SELECT f.year, f.semester, count(*) AS students, avg(f.gpa) AS first_gpa,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sem b WHERE b.student_id = f.student_id
                                      AND b.idx = f.idx + 3)) AS returned_next_year
FROM firsts f
GROUP BY f.year, f.semester
