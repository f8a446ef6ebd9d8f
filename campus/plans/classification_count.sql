-- Students of Computer Science whose summed quality points fall in the
-- Senior band; no row when none.
WITH per_student AS (
    SELECT ce.student_id, p.program_id, sum(g.quality_point) AS points
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    WHERE lower(regexp_replace(p.program, '\s+$', '')) IN ('computer science')
    GROUP BY ce.student_id, p.program_id
), labelled AS (
    SELECT ps.*, b.classification
    FROM per_student ps
    LEFT JOIN class_bands b ON ps.points >= b.min_credits AND ps.points <= b.max_credits
)
SELECT count(*) AS classification
FROM labelled
WHERE lower(regexp_replace(classification, '\s+$', '')) IN ('senior')
HAVING count(*) > 0
