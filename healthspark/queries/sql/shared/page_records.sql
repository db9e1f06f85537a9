-- The extracted results of chosen_pages, with the reason why a load would reject one.
SELECT subject_id, path, page_no, line_no, test_date, panel_name, test_name, result_value,
    result_text, result_flag, result_unit, reference_range_text, reference_range_low,
    reference_range_high, result_flag IS NOT NULL AS is_abnormal, modified_at,
    CASE
        WHEN length(panel_name) > 255 THEN 'panel_name'
        WHEN length(test_name) > 255 THEN 'test_name'
        WHEN length(result_text) > 255 THEN 'result_text'
        WHEN length(reference_range_text) > 500 THEN 'reference_range_text'
    END AS reject_reason
FROM {{shared/page_results}}
JOIN {{shared/page_dates}} USING (subject_id, path)
WHERE length(test_name) >= 3
