-- Courses with several sections in a term: fewest, most and mean students.
SELECT o.course_id, o.term_id, count(*) AS sections, min(n) AS fewest, max(n) AS most, avg(n) AS mean_students
FROM (SELECT o.*, (SELECT count(*) FROM current_enrollments ce WHERE ce.offering_id = o.offering_id) AS n
      FROM offerings o) o
GROUP BY o.course_id, o.term_id HAVING count(*) >= 2
