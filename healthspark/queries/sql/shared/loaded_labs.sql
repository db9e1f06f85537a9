-- The results that a load inserts from the report files.
SELECT *
FROM {{shared/file_records}} ANTI JOIN lab_results USING (subject_id, test_date, test_name)
WHERE reject_reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_id, test_date, test_name ORDER BY path, page_no, line_no
)
