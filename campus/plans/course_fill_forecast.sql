-- Mean enrollment per course and semester over the years 2024 to 2026 in which it was offered.
WITH yearly AS (
    SELECT o.course_id, t.semester, t.year, count(ce.student_id) AS students
    FROM offerings o
    JOIN terms t ON t.term_id = o.term_id
    LEFT JOIN current_enrollments ce ON ce.offering_id = o.offering_id
    WHERE t.year IN (2024, 2025, 2026)
    GROUP BY ALL
)
SELECT course_id, semester, count(*) AS years_offered, avg(students) AS expected_enrollment,
       arg_max(students, year) AS last_enrollment
FROM yearly GROUP BY course_id, semester
