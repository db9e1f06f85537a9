SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY d.date)::INT AS row_no,
    d.date::VARCHAR AS date, * EXCLUDE (request_id, subject_id, date)
FROM {{shared/request_days}} d
QUALIFY row_no <= 10
