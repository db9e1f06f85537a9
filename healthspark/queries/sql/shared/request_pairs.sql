-- Net calories (x) and weight change (y) of the weigh-ins inside each request's window.
SELECT request_id, subject_id, net_calories AS x,
    weight_lb - lag(weight_lb) OVER (PARTITION BY request_id ORDER BY date) AS y
FROM {{shared/request_days}}
WHERE weight_lb IS NOT NULL
QUALIFY y IS NOT NULL
