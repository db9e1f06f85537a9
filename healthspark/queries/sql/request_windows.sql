WITH spans AS (
    SELECT subject_id, list(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
    FROM {{shared/stored_days}}
    GROUP BY subject_id
), windows AS (
    SELECT request_id, dates,
        CASE preset
            WHEN 'Last 7 Days' THEN [last_date - 7, last_date]
            WHEN 'Last 30 Days' THEN [last_date - 30, last_date]
            WHEN 'Last 90 Days' THEN [last_date - 90, last_date]
            WHEN 'All Time' THEN [first_date, last_date]
            ELSE [coalesce(start_date, first_date), coalesce(end_date, last_date)]
        END AS ends
    FROM view_requests JOIN spans USING (subject_id)
)
SELECT request_id, subject_id, ends[1] AS window_start, ends[2] AS window_end,
    coalesce(len(dates), 0) AS timeline_days,
    coalesce(len(list_filter(dates, lambda d: d BETWEEN ends[1] AND ends[2])), 0) AS day_count
FROM view_requests LEFT JOIN windows USING (request_id)
