-- Per program and regular semester: enrolled students and those enrolled
-- in the following regular semester; the latest regular semester omitted.
WITH reg AS (
    SELECT DISTINCT ce.student_id, s.program_id, t.year, t.semester,
           t.year * 2 + CASE WHEN t.semester = 'Fall' THEN 1 ELSE 0 END AS r
    FROM current_enrollments ce
    JOIN terms t ON t.term_id = ce.term_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    WHERE t.semester IN ('Spring', 'Fall')
)
SELECT a.program_id, a.year, a.semester, count(*) AS enrolled,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reg b WHERE b.student_id = a.student_id AND b.r = a.r + 1)) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM reg b WHERE b.student_id = a.student_id AND b.r = a.r + 1)) / count(*) AS rate
FROM reg a
WHERE a.r < (SELECT max(r) FROM reg)
GROUP BY a.program_id, a.year, a.semester
