SELECT subject_id, date, metric, value, if(value < low, 'low', 'high') AS side
FROM (
    SELECT subject_id, date,
        unnest(['weight_lb', 'body_fat_pct']) AS metric, unnest([weight_lb, body_fat_pct]) AS value,
        unnest([140, 3]) AS low, unnest([300, 25]) AS high
    FROM {{latest_weigh_in_per_day}}
)
WHERE value NOT BETWEEN low AND high
