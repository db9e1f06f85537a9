WITH chosen_pages AS {{shared/given_pages}}, candidates AS (
    SELECT * FROM {{shared/page_records}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subject_id, test_date, test_name
        ORDER BY modified_at DESC, path DESC, page_no, line_no
    )
)
SELECT subject_id, test_date, test_name, path,
    s.result_value AS stored_value, c.result_value AS reported_value,
    coalesce(s.result_text, '') AS stored_text, coalesce(c.result_text, '') AS reported_text,
    coalesce(s.result_flag, '') AS stored_flag, coalesce(c.result_flag, '') AS reported_flag
FROM candidates c JOIN lab_results s USING (subject_id, test_date, test_name)
WHERE stored_value IS DISTINCT FROM reported_value
    OR stored_text <> reported_text
    OR stored_flag <> reported_flag
