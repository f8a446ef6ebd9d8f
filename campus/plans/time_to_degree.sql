-- Per program and entry year: graduates (120 earned credits) and enrolled
-- semesters from entry through graduation.
WITH sem AS (
    SELECT ce.student_id, p.program, t.year,
           t.year * 3 + CASE t.semester WHEN 'Spring' THEN 0 WHEN 'Summer' THEN 1 ELSE 2 END AS idx,
           coalesce(sum(ce.credits) FILTER (WHERE ce.grade_id BETWEEN 1 AND 7), 0) AS earned
    FROM current_enrollments ce
    JOIN terms t ON t.term_id = ce.term_id
    JOIN students s ON s.student_id = ce.student_id
    JOIN programs p ON p.program_id = s.program_id
    GROUP BY ce.student_id, p.program, t.year, t.semester
), cum AS (
    SELECT *, sum(earned) OVER (PARTITION BY student_id ORDER BY idx) AS cum_earned,
           row_number() OVER (PARTITION BY student_id ORDER BY idx) AS nth,
           first_value(year) OVER (PARTITION BY student_id ORDER BY idx) AS entry_year
    FROM sem
)
SELECT program, entry_year, count(*) AS graduates, avg(nth) AS mean_semesters,
       min(nth)::INTEGER AS min_semesters, max(nth)::INTEGER AS max_semesters
FROM cum
WHERE cum_earned >= 120 AND cum_earned - earned < 120
GROUP BY program, entry_year
