SELECT source, received_at::DATE AS received_date, count(*) AS total_rows,
    count(*) FILTER (date IS NULL) AS invalid_dates,
    count(*) FILTER (received_at::DATE - date > 1) AS late_rows,
    max(received_at::DATE - date)::INT AS max_delay_days
FROM {{shared/dated_entries}}
GROUP BY ALL
