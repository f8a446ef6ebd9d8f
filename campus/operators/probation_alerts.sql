SELECT student_id, alert_at, gpa FROM (
    SELECT *, lag(gpa) OVER (PARTITION BY student_id ORDER BY alert_at) AS before FROM (
        SELECT m.student_id, m.valid_from AS alert_at,
               avg(g.quality_point) FILTER (WHERE h.grade_id BETWEEN 1 AND 8) AS gpa
        FROM (SELECT DISTINCT student_id, valid_from FROM history) m
        JOIN history h ON h.student_id = m.student_id AND h.valid_from <= m.valid_from
                      AND (h.valid_to IS NULL OR h.valid_to > m.valid_from)
        LEFT JOIN grades g ON g.grade_id = h.grade_id
        GROUP BY m.student_id, m.valid_from
    )
) WHERE gpa < 2.0 AND (before IS NULL OR before >= 2.0)
