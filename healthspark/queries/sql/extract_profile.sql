WITH weights AS (
    SELECT 'weigh_ins' AS source, subject_id,
        min(weight_lb) AS min_weight_lb, max(weight_lb) AS max_weight_lb
    FROM {{latest_weigh_in_per_day}}
    GROUP BY subject_id
), profiles AS (
    SELECT source, subject_id, count(*) AS total_rows,
        count(*) - count(DISTINCT entry_id) AS repeated_rows,
        count(*) FILTER (date IS NULL) AS invalid_dates, count(date) AS valid_rows,
        min(date) AS first_date, max(date) AS last_date, min(date) IS NULL AS is_empty
    FROM {{shared/dated_entries}}
    GROUP BY source, subject_id
)
SELECT * FROM profiles LEFT JOIN weights USING (source, subject_id)
