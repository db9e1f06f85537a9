WITH days AS (SELECT * EXCLUDE (subject_id) FROM {{shared/request_days}})
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY days.date)::INT AS row_no,
    days.date::VARCHAR AS date, COLUMNS(* EXCLUDE (request_id, date))::DOUBLE
FROM days
UNION ALL
SELECT request_id, (count(date) + 1)::INT, 'AVERAGE', avg(COLUMNS(* EXCLUDE (request_id, date)))
FROM (SELECT request_id FROM {{request_windows}} WHERE window_start IS NOT NULL)
LEFT JOIN days USING (request_id)
GROUP BY request_id
