SELECT subject_id, date,
    count(*) OVER w7 AS days_7, avg(calories_intake) OVER w7 AS avg_intake_7,
    avg(net_calories) OVER w7 AS avg_net_7, avg(weight_lb) OVER w7 AS avg_weight_7,
    count(*) OVER w30 AS days_30, avg(calories_intake) OVER w30 AS avg_intake_30,
    avg(net_calories) OVER w30 AS avg_net_30, avg(weight_lb) OVER w30 AS avg_weight_30,
    count(*) OVER w90 AS days_90, avg(calories_intake) OVER w90 AS avg_intake_90,
    avg(net_calories) OVER w90 AS avg_net_90, avg(weight_lb) OVER w90 AS avg_weight_90
FROM {{daily_timeline}}
WINDOW
    w7 AS (PARTITION BY subject_id ORDER BY date RANGE INTERVAL 7 DAYS PRECEDING),
    w30 AS (PARTITION BY subject_id ORDER BY date RANGE INTERVAL 30 DAYS PRECEDING),
    w90 AS (PARTITION BY subject_id ORDER BY date RANGE INTERVAL 90 DAYS PRECEDING)
