SELECT * EXCLUDE (path, page_no, line_no, modified_at, reject_reason), path
FROM {{shared/file_records}} ANTI JOIN lab_results USING (subject_id, test_date, test_name)
WHERE reject_reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_id, test_date, test_name ORDER BY modified_at, path, page_no, line_no
)
