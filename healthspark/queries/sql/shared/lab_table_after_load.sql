-- The lab table after a load, without the ids, which may be any unused numbers.
SELECT * EXCLUDE (id) FROM lab_results
UNION ALL BY NAME
SELECT * EXCLUDE (path, page_no, line_no, modified_at, reject_reason),
    'Example Lab' AS lab_name, TIMESTAMP '2026-03-01' AS created_at
FROM {{shared/loaded_labs}}
