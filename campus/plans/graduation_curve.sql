-- Product-limit estimate of graduation by semesters since entry, per program.
WITH sem AS (
    SELECT ce.student_id, s.program_id,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS graded,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce JOIN terms t ON t.term_id = ce.term_id
    JOIN students s ON s.student_id = ce.student_id WHERE s.program_id IS NOT NULL
    GROUP BY ce.student_id, s.program_id, idx
), last AS (SELECT max(idx) AS last FROM sem WHERE graded > 0),
cum AS (SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) AS credits FROM sem),
spent AS (
    SELECT program_id, student_id, min(idx) FILTER (WHERE credits >= 120) AS done,
           coalesce(min(idx) FILTER (WHERE credits >= 120), (SELECT last FROM last)) - min(idx) + 1 AS semesters
    FROM cum GROUP BY program_id, student_id HAVING min(idx) <= (SELECT last FROM last)
), steps AS (
    SELECT g.program_id, g.semesters, g.graduates,
           (SELECT count(*) FROM spent x WHERE x.program_id = g.program_id AND x.semesters >= g.semesters) AS at_risk
    FROM (SELECT program_id, semesters, count(*) AS graduates FROM spent WHERE done IS NOT NULL GROUP BY ALL) g
)
SELECT a.program_id, a.semesters::INTEGER AS semesters, a.at_risk, a.graduates,
       1 - product(1 - b.graduates / b.at_risk) AS share_graduated
FROM steps a JOIN steps b ON b.program_id = a.program_id AND b.semesters <= a.semesters
GROUP BY a.program_id, a.semesters, a.at_risk, a.graduates
