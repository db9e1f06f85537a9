WITH labs AS {{shared/request_labs}}, options AS (
    SELECT request_id, 'panel' AS kind, panel_name AS name, true AS is_preferred FROM labs
    UNION
    SELECT request_id, 'test', test_name,
        regexp_matches(lower(test_name), 'tsh|glucose|chol|ldl|hdl|a1c|triglycer')
    FROM labs
    WHERE is_chosen
)
SELECT request_id, kind, name,
    row_number() OVER (PARTITION BY request_id, kind ORDER BY name)::INT AS option_no,
    CASE
        WHEN bool_or(is_preferred) OVER (PARTITION BY request_id, kind) THEN is_preferred
        ELSE option_no <= 3
    END AS is_default
FROM options
