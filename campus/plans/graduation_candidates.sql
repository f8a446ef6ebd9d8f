-- Students reaching 120 earned credits: the semester they first reach it,
-- final earned credits and GPA.
WITH sem AS (
    SELECT ce.student_id, t.year, t.semester,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce
    JOIN terms t ON t.term_id = ce.term_id
    GROUP BY ce.student_id, t.year, t.semester
), cum AS (
    SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) AS cum_earned,
           sum(earned) OVER (PARTITION BY student_id) AS total
    FROM sem
), gpa AS (
    SELECT ce.student_id, avg(g.quality_point) AS gpa
    FROM current_enrollments ce JOIN grades g ON g.grade_id = ce.grade_id
    JOIN terms t ON t.term_id = ce.term_id
    WHERE ce.grade_id BETWEEN 1 AND 8 GROUP BY ce.student_id
)
SELECT c.student_id, c.year, c.semester, c.total::BIGINT AS earned_credits, gpa.gpa
FROM cum c LEFT JOIN gpa ON gpa.student_id = c.student_id
WHERE c.cum_earned >= 120 AND c.cum_earned - c.earned < 120
