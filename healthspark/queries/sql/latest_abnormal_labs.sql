SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY test_date DESC, test_name)::INT AS place,
    test_date, panel_name, test_name, result_value, result_unit, result_flag, reference_range_text
FROM {{labs_in_window}}
WHERE is_abnormal
QUALIFY place <= 10
