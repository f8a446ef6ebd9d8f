-- GPA, posted grades and credits per student and term.
SELECT ce.student_id, ce.term_id, t.year, t.semester, count(*) AS graded,
       avg(g.quality_point) AS gpa, coalesce(sum(ce.credits), 0)::BIGINT AS credits
FROM current_enrollments ce
JOIN grades g ON g.grade_id = ce.grade_id
JOIN terms t ON t.term_id = ce.term_id
WHERE ce.grade_id BETWEEN 1 AND 8
GROUP BY ce.student_id, ce.term_id, t.year, t.semester
