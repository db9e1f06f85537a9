-- Net calories (x) and weight change (y) over each subject's whole history.
SELECT subject_id, net_calories AS x,
    weight_lb - lag(weight_lb) OVER (PARTITION BY subject_id ORDER BY date) AS y
FROM {{daily_timeline}}
WHERE weight_lb IS NOT NULL
QUALIFY y IS NOT NULL
