-- Per trimmed subject code and semester: posted grades and pass rate.
SELECT trim(sj.subject) AS subject, t.year, t.semester, count(*) AS graded,
       count(*) FILTER (WHERE g.quality_point >= 2.0) AS passed,
       count(*) FILTER (WHERE g.quality_point >= 2.0) / count(*) AS pass_rate
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN terms t ON t.term_id = ce.term_id
JOIN courses c ON c.course_id = ce.course_id
JOIN subjects sj ON sj.subject_id = c.subject_id
WHERE ce.grade_id BETWEEN 1 AND 8
GROUP BY trim(sj.subject), t.year, t.semester
