-- Top 10 students per program by GPA (at least 12 posted grades), rank ties shared.
SELECT * FROM (
    SELECT program_id, student_id, gpa, graded,
           rank() OVER (PARTITION BY program_id ORDER BY gpa DESC)::INTEGER AS rank
    FROM (
        SELECT s.program_id, ce.student_id, avg(g.quality_point) AS gpa, count(*) AS graded
        FROM current_enrollments ce
        JOIN grades g ON g.grade_id = ce.grade_id
        JOIN students s ON s.student_id = ce.student_id
        JOIN programs p ON p.program_id = s.program_id
        WHERE ce.grade_id BETWEEN 1 AND 8
        GROUP BY s.program_id, ce.student_id
        HAVING count(*) >= 12
    ) x
) y WHERE rank <= 10
