-- Terms with missing dates, an end before the start, or lying outside a
-- dated full term of their year and semester.
SELECT term_id, semester, year, term_type, issue FROM (
    SELECT t.*, CASE
        WHEN t.start_date IS NULL OR t.end_date IS NULL THEN 'missing_dates'
        WHEN t.end_date < t.start_date THEN 'end_before_start'
        WHEN t.term_type NOT LIKE '%Full Term%' AND EXISTS (
            SELECT 1 FROM terms f WHERE f.year = t.year AND f.semester = t.semester
              AND f.term_type LIKE '%Full Term%' AND f.start_date IS NOT NULL AND f.end_date IS NOT NULL
              AND NOT (t.start_date >= f.start_date AND t.end_date <= f.end_date))
        THEN 'outside_full_term' END AS issue
    FROM terms t
) x WHERE issue IS NOT NULL
