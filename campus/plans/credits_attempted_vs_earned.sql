-- Per student: credits attempted, earned, failed, in progress.
SELECT student_id, attempted, earned, failed, in_progress,
       CASE WHEN earned + failed = 0 THEN NULL ELSE earned / (earned + failed) END AS completion_rate
FROM (
    SELECT ce.student_id,
           coalesce(sum(ce.credits), 0)::BIGINT AS attempted,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0)::BIGINT AS earned,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id = 8), 0)::BIGINT AS failed,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id = 9), 0)::BIGINT AS in_progress
    FROM current_enrollments ce JOIN grades g ON g.grade_id = ce.grade_id
    GROUP BY ce.student_id
) x
