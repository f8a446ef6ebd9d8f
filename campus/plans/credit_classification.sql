-- Every student's credits of posted grades (F included) and class band.
SELECT s.student_id, coalesce(c.credits, 0)::BIGINT AS credits, cb.classification
FROM students s
LEFT JOIN (SELECT student_id, sum(credits) AS credits FROM current_enrollments
           WHERE grade_id BETWEEN 1 AND 8 GROUP BY student_id) c ON c.student_id = s.student_id
LEFT JOIN class_bands cb ON coalesce(c.credits, 0) BETWEEN cb.min_credits AND cb.max_credits
