WITH figures AS (
    SELECT request_id, v.subject_id, r, r * r AS r_squared, abnormal_rate, pair_count, strength,
        direction
    FROM view_requests v
    LEFT JOIN {{weight_correlation}} USING (request_id)
    LEFT JOIN {{lab_summary}} USING (request_id)
), printed AS (
    SELECT *,
        printf('%.3f', round_even(round(r * 1e6) / 1e3, 0)::BIGINT / 1e3) AS r_text,
        printf('%.3f', round_even(round(r_squared * 1e6) / 1e3, 0) / 1e3) AS squared_text,
        printf('%.1f', round_even(round(abnormal_rate * 1e6) / 1e5, 0) / 10) AS rate_text
    FROM figures
)
SELECT request_id, subject_id,
    'Correlation coefficient: ' || r_text || ' - ' || strength || ' ' || direction
        || ' correlation' AS correlation_text,
    if(pair_count >= 3, 'Trend (R²=' || squared_text || ')', NULL) AS r_squared_text,
    rate_text || '%' AS abnormal_rate_text
FROM printed
