-- Per student and semester: counts, points, earned credits, running totals.
WITH r AS (
    SELECT ce.student_id, t.year, t.semester,
           CASE t.semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 WHEN 'Fall' THEN 3 END AS semester_rank,
           count(*) AS enrolled,
           count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS graded,
           coalesce(sum(g.quality_point) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8), 0)::DOUBLE AS points,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0)::BIGINT AS earned_credits,
           count(*) FILTER (WHERE ce.grade_id = 9) AS in_progress,
           CASE WHEN count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) > 0
                THEN bool_and(g.quality_point >= 2.0) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) END AS all_passed
    FROM current_enrollments ce
    JOIN grades g ON g.grade_id = ce.grade_id
    JOIN terms t ON t.term_id = ce.term_id
    GROUP BY ce.student_id, t.year, t.semester
)
SELECT student_id, year, semester, semester_rank, enrolled, graded, points, earned_credits,
       in_progress, all_passed,
       sum(points) OVER w AS cum_points,
       sum(graded) OVER w::BIGINT AS cum_graded,
       sum(earned_credits) OVER w::BIGINT AS cum_earned_credits,
       sum(points) OVER w / nullif(sum(graded) OVER w, 0) AS cum_gpa
FROM r
WINDOW w AS (PARTITION BY student_id ORDER BY year, semester_rank
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
