-- Offerings of terms ended before 2026-10-15 with in-progress or unposted grades.
SELECT ce.offering_id, ce.term_id, ce.employee_id,
       count(*) FILTER (WHERE ce.grade_id = 9) AS in_progress,
       count(*) FILTER (WHERE ce.grade_id IS NULL) AS unposted
FROM current_enrollments ce
JOIN terms t ON t.term_id = ce.term_id
WHERE t.end_date < DATE '2026-10-15' AND (ce.grade_id = 9 OR ce.grade_id IS NULL)
GROUP BY ce.offering_id, ce.term_id, ce.employee_id
