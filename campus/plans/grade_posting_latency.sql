-- Per term: days from term end to each pair's first posted grade.
WITH first AS (
    SELECT student_id, offering_id, min(recorded_at) AS posted_at FROM enrollments
    WHERE grade_id BETWEEN 1 AND 8 GROUP BY student_id, offering_id
), lat AS (
    SELECT o.term_id, date_diff('day', t.end_date, CAST(f.posted_at AS DATE)) AS days
    FROM first f JOIN offerings o ON o.offering_id = f.offering_id
    JOIN terms t ON t.term_id = o.term_id WHERE t.end_date IS NOT NULL
)
SELECT term_id, count(*) AS postings, quantile_disc(days, 0.5)::INTEGER AS median_days,
       max(days)::INTEGER AS max_days, count(*) FILTER (WHERE days > 14) AS over_14
FROM lat GROUP BY term_id
