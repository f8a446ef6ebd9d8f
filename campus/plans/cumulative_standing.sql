-- Each student's posted grades, GPA, earned credits, band, probation flag
-- and latest enrolled semester.
WITH per AS (
    SELECT ce.student_id,
           count(*) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS graded,
           avg(g.quality_point) FILTER (WHERE ce.grade_id BETWEEN 1 AND 8) AS gpa,
           sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7) AS earned,
           max(t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END) AS last_idx
    FROM current_enrollments ce
    LEFT JOIN grades g ON g.grade_id = ce.grade_id
    LEFT JOIN terms t ON t.term_id = ce.term_id
    GROUP BY ce.student_id
)
SELECT s.student_id, coalesce(per.graded, 0) AS graded, per.gpa,
       coalesce(per.earned, 0)::BIGINT AS earned_credits, cb.classification,
       CASE WHEN per.gpa IS NULL THEN NULL ELSE per.gpa < 2.0 END AS on_probation,
       (per.last_idx // 3)::INTEGER AS last_year,
       CASE per.last_idx % 3 WHEN 0 THEN 'Spring' WHEN 1 THEN 'Summer' WHEN 2 THEN 'Fall' END AS last_semester
FROM students s
LEFT JOIN per ON per.student_id = s.student_id
LEFT JOIN class_bands cb ON coalesce(per.earned, 0) BETWEEN cb.min_credits AND cb.max_credits
