WITH days AS (
    SELECT subject_id, date, calories_intake, calories_burned, net_calories, weight_lb,
        max(date) OVER (PARTITION BY subject_id) AS window_end
    FROM {{stream_net_calories}} FULL JOIN {{latest_weigh_in_per_day}} USING (subject_id, date)
)
SELECT subject_id, window_end - 7 AS window_start, window_end, count(*) AS day_count,
    avg(calories_intake) AS avg_calories_intake, avg(calories_burned) AS avg_calories_burned,
    avg(coalesce(net_calories, 0)) AS avg_net_calories, avg(weight_lb) AS avg_weight_lb
FROM days
WHERE date >= window_end - 7
GROUP BY subject_id, window_end
