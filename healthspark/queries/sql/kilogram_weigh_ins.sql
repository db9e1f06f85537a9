SELECT subject_id, date, weight_lb, median(weight_lb) OVER (PARTITION BY subject_id) AS median_lb,
    weight_lb * 2.20462 AS converted_lb
FROM {{latest_weigh_in_per_day}}
QUALIFY abs(converted_lb - median_lb) < 0.15 * median_lb
