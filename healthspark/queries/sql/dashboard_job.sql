WITH trends AS (
    SELECT request_id, count(*) AS pairs,
        if(count(*) >= 3 AND min(x) < max(x), regr_slope(y, x), NULL) AS slope
    FROM {{shared/request_pairs}}
    GROUP BY request_id
), shown AS (
    SELECT request_id, count(*) AS results FROM {{labs_in_window}} GROUP BY request_id
)
SELECT request_id, w.subject_id, window_start, window_end, w.day_count,
    avg_calories_intake, avg_calories_burned, avg_net_calories, avg_weight_lb,
    coalesce(pairs, 0) AS weight_pairs, if(abs(slope) <= 1e-12, 0, slope) AS trend_slope,
    coalesce(total_tests, 0) AS total_tests, coalesce(abnormal_tests, 0) AS abnormal_tests,
    latest_lab_date, coalesce(results, 0) AS shown_tests
FROM {{request_windows}} w
LEFT JOIN {{summary_metrics}} USING (request_id)
LEFT JOIN trends USING (request_id)
LEFT JOIN {{lab_summary}} USING (request_id)
LEFT JOIN shown USING (request_id)
