-- Programs matching three typed names, ignoring case and trailing blanks.
SELECT p.program_id, p.program, p.department_id, d.department_description
FROM programs p LEFT JOIN departments d ON d.department_id = p.department_id
WHERE lower(regexp_replace(p.program, '\s+$', '')) IN (' computer science', 'data science', 'political science')
