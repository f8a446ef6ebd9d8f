-- Return after a year by result in the courses of the first semester.
WITH taken AS (
    SELECT ce.student_id, o.course_id, g.quality_point,
           t.year * 10 + CASE t.semester WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 2 ELSE 3 END AS sem
    FROM current_enrollments ce
    JOIN students s ON s.student_id = ce.student_id AND s.program_id IS NOT NULL
    JOIN offerings o ON o.offering_id = ce.offering_id
    JOIN terms t ON t.term_id = o.term_id
    LEFT JOIN grades g ON g.grade_id = ce.grade_id
),
entry AS (
    SELECT student_id, min(sem) AS sem FROM taken GROUP BY student_id
    HAVING min(sem) + 10 <= (SELECT max(sem) FROM taken)
),
result AS (
    SELECT k.student_id, k.course_id, max(k.quality_point) >= 2.0 AS passed,
           EXISTS (SELECT 1 FROM taken later WHERE later.student_id = k.student_id AND later.sem = k.sem + 10) AS returned
    FROM taken k JOIN entry e ON e.student_id = k.student_id AND e.sem = k.sem
    GROUP BY k.student_id, k.course_id, k.sem HAVING max(k.quality_point) IS NOT NULL
)
SELECT course_id, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE passed AND returned) AS passed_returned,
       count(*) FILTER (WHERE NOT passed) AS failed,
       count(*) FILTER (WHERE NOT passed AND returned) AS failed_returned
FROM result GROUP BY course_id
