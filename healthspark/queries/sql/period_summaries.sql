WITH days AS (
    SELECT *, min(date) OVER (PARTITION BY subject_id) AS first_date FROM {{daily_timeline}}
), periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
        unnest([date_trunc('week', date), date_trunc('month', date), first_date])::DATE period_start
    FROM days
)
SELECT subject_id, grain, period_start, count(*) AS day_count,
    avg(calories_intake) AS avg_calories_intake, avg(net_calories) AS avg_net_calories,
    avg(weight_lb) AS avg_weight_lb,
    coalesce(sum(steps), 0)::BIGINT AS total_steps, coalesce(sum(distance), 0) AS total_distance,
    if(count(weight_lb) > 1, arg_max(weight_lb, date) - arg_min(weight_lb, date), NULL) weight_delta
FROM periods
GROUP BY subject_id, grain, period_start
