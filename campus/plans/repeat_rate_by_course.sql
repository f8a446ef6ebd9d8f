-- Per course: students, repeaters, repeat rate, improved repeaters.
WITH a AS (
    SELECT ce.student_id, ce.course_id,
           CASE WHEN ce.grade_id BETWEEN 1 AND 8 THEN g.quality_point END AS pts,
           row_number() OVER (PARTITION BY ce.student_id, ce.course_id ORDER BY t.year,
               CASE t.semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 END,
               t.start_date NULLS FIRST, ce.offering_id) AS k,
           count(*) OVER (PARTITION BY ce.student_id, ce.course_id) AS attempts
    FROM current_enrollments ce
    LEFT JOIN grades g ON g.grade_id = ce.grade_id
    JOIN terms t ON t.term_id = ce.term_id
), p AS (
    SELECT f.course_id, f.attempts, f.pts AS first_pts, l.pts AS last_pts
    FROM a f JOIN a l ON l.student_id = f.student_id AND l.course_id = f.course_id AND l.k = l.attempts
    WHERE f.k = 1
)
SELECT course_id, count(*) AS students, count(*) FILTER (WHERE attempts >= 2) AS repeaters,
       count(*) FILTER (WHERE attempts >= 2) / count(*) AS repeat_rate,
       count(*) FILTER (WHERE attempts >= 2 AND last_pts > first_pts) AS improved
FROM p GROUP BY course_id
