-- Per offering: students, posted grades, passes, in progress, unposted.
SELECT o.offering_id, o.course_id, o.term_id,
       count(ce.student_id) AS students,
       count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS graded,
       count(*) FILTER (WHERE g.quality_point >= 2.0) AS passed,
       count(*) FILTER (WHERE ce.grade_id = 9) AS in_progress,
       count(*) FILTER (WHERE ce.student_id IS NOT NULL AND ce.grade_id IS NULL) AS ungraded
FROM offerings o
LEFT JOIN current_enrollments ce ON ce.offering_id = o.offering_id
LEFT JOIN grades g ON g.grade_id = ce.grade_id
GROUP BY o.offering_id, o.course_id, o.term_id
