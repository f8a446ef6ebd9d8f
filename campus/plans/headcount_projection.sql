-- Fall headcounts of three more years, from the moves between the last two falls.
WITH sem AS (
    SELECT ce.student_id, s.program_id, t.year, t.semester,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce JOIN terms t ON t.term_id = ce.term_id
    JOIN students s ON s.student_id = ce.student_id GROUP BY ALL
), falls AS (
    SELECT b.student_id, coalesce(b.program_id, -1) AS program_id, b.year, coalesce(cb.classification, '-') AS class
    FROM (SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) - earned AS credits FROM sem) b
    LEFT JOIN class_bands cb ON b.credits BETWEEN cb.min_credits AND cb.max_credits WHERE b.semester = 'Fall'
), last AS (SELECT * FROM falls WHERE year = 2025), now AS (SELECT * FROM falls WHERE year = 2026),
new AS (
    SELECT n.program_id, n.class, count(*) - count(l.student_id) AS new, count(*) AS heads
    FROM now n LEFT JOIN last l ON l.student_id = n.student_id GROUP BY n.program_id, n.class
), sizes AS (SELECT program_id, class, count(*) AS heads FROM last GROUP BY ALL),
moves AS (
    SELECT l.program_id, l.class AS a, n.class AS b, count(*) AS heads
    FROM last l JOIN now n ON n.student_id = l.student_id GROUP BY ALL
), shares AS (
    SELECT m.program_id, m.a, m.b, m.heads / s.heads AS share
    FROM moves m JOIN sizes s ON s.program_id = m.program_id AND s.class = m.a
), y1 AS (
    SELECT n.program_id, n.class, n.new + coalesce((SELECT sum(h.heads * s.share) FROM new h JOIN shares s
        ON s.program_id = h.program_id AND s.a = h.class WHERE h.program_id = n.program_id AND s.b = n.class), 0) AS heads FROM new n
), y2 AS (
    SELECT n.program_id, n.class, n.new + coalesce((SELECT sum(h.heads * s.share) FROM y1 h JOIN shares s
        ON s.program_id = h.program_id AND s.a = h.class WHERE h.program_id = n.program_id AND s.b = n.class), 0) AS heads FROM new n
), y3 AS (
    SELECT n.program_id, n.class, n.new + coalesce((SELECT sum(h.heads * s.share) FROM y2 h JOIN shares s
        ON s.program_id = h.program_id AND s.a = h.class WHERE h.program_id = n.program_id AND s.b = n.class), 0) AS heads FROM new n
)
SELECT nullif(program_id, -1) AS program_id, year, nullif(class, '-') AS classification, heads::DOUBLE AS expected_students
FROM (SELECT *, 2027 AS year FROM y1 UNION ALL SELECT *, 2028 FROM y2 UNION ALL SELECT *, 2029 FROM y3)
