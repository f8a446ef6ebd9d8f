-- Per foreign key: non-null values matching no target row, and nulls.
SELECT 'enrollments.student_id' AS relation, count(*) FILTER (WHERE x.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students t WHERE t.student_id = x.student_id)) AS dangling, count(*) FILTER (WHERE x.student_id IS NULL) AS nulls FROM enrollments x
UNION ALL SELECT 'enrollments.offering_id', count(*) FILTER (WHERE x.offering_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM offerings t WHERE t.offering_id = x.offering_id)), count(*) FILTER (WHERE x.offering_id IS NULL) FROM enrollments x
UNION ALL SELECT 'enrollments.grade_id', count(*) FILTER (WHERE x.grade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM grades t WHERE t.grade_id = x.grade_id)), count(*) FILTER (WHERE x.grade_id IS NULL) FROM enrollments x
UNION ALL SELECT 'offerings.course_id', count(*) FILTER (WHERE x.course_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM courses t WHERE t.course_id = x.course_id)), count(*) FILTER (WHERE x.course_id IS NULL) FROM offerings x
UNION ALL SELECT 'offerings.term_id', count(*) FILTER (WHERE x.term_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms t WHERE t.term_id = x.term_id)), count(*) FILTER (WHERE x.term_id IS NULL) FROM offerings x
UNION ALL SELECT 'offerings.employee_id', count(*) FILTER (WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees t WHERE t.employee_id = x.employee_id)), count(*) FILTER (WHERE x.employee_id IS NULL) FROM offerings x
UNION ALL SELECT 'courses.subject_id', count(*) FILTER (WHERE x.subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subjects t WHERE t.subject_id = x.subject_id)), count(*) FILTER (WHERE x.subject_id IS NULL) FROM courses x
UNION ALL SELECT 'students.program_id', count(*) FILTER (WHERE x.program_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM programs t WHERE t.program_id = x.program_id)), count(*) FILTER (WHERE x.program_id IS NULL) FROM students x
UNION ALL SELECT 'students.student_level_id', count(*) FILTER (WHERE x.student_level_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM student_levels t WHERE t.student_level_id = x.student_level_id)), count(*) FILTER (WHERE x.student_level_id IS NULL) FROM students x
UNION ALL SELECT 'subjects.department_id', count(*) FILTER (WHERE x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments t WHERE t.department_id = x.department_id)), count(*) FILTER (WHERE x.department_id IS NULL) FROM subjects x
UNION ALL SELECT 'programs.department_id', count(*) FILTER (WHERE x.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments t WHERE t.department_id = x.department_id)), count(*) FILTER (WHERE x.department_id IS NULL) FROM programs x
