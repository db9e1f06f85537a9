WITH strict_records AS (
    WITH chosen_pages AS (SELECT *, true AS is_strict FROM report_pages)
    SELECT * EXCLUDE (modified_at, reject_reason) FROM {{shared/page_records}}
)
SELECT s.*, d.test_name IS NULL AS recovered
FROM strict_records s LEFT JOIN {{lab_records}} d USING (subject_id, path, page_no, line_no)
