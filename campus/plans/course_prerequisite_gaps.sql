-- Students whose first course numbered 300+ in a subject precedes any
-- lower-numbered course of that subject.
WITH r AS (
    SELECT ce.student_id, c.subject_id,
           CAST(NULLIF(regexp_extract(trim(c.course_number), '^(\d+)', 1), '') AS INTEGER) AS level,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 WHEN 'Fall' THEN 2 END AS idx
    FROM current_enrollments ce
    JOIN terms t ON t.term_id = ce.term_id
    JOIN courses c ON c.course_id = ce.course_id
    WHERE c.subject_id IS NOT NULL
), per AS (
    SELECT student_id, subject_id, min(idx) FILTER (WHERE level >= 300) AS upper,
           min(idx) FILTER (WHERE level < 300) AS lower
    FROM r WHERE level IS NOT NULL GROUP BY student_id, subject_id
)
SELECT student_id, subject_id, (upper // 3)::INTEGER AS first_upper_year,
       CASE upper % 3 WHEN 0 THEN 'Spring' WHEN 1 THEN 'Summer' ELSE 'Fall' END AS first_upper_semester,
       (lower // 3)::INTEGER AS first_lower_year,
       CASE lower % 3 WHEN 0 THEN 'Spring' WHEN 1 THEN 'Summer' WHEN 2 THEN 'Fall' END AS first_lower_semester
FROM per WHERE upper IS NOT NULL AND (lower IS NULL OR upper < lower)
