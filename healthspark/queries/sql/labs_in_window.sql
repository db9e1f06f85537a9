SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY test_date, test_name)::INT AS row_no,
    * EXCLUDE (request_id, tests, id, subject_id, created_at, is_chosen)
FROM {{shared/request_labs}}
WHERE is_chosen
