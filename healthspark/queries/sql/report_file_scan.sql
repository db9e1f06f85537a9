WITH page_counts AS (SELECT subject_id, path, count(*) AS n FROM {{report_page_text}} GROUP BY ALL),
    results AS (SELECT subject_id, path, count(*) AS n FROM {{shared/file_records}} GROUP BY ALL)
SELECT subject_id, path,
    row_number() OVER (PARTITION BY subject_id ORDER BY path)::INT AS file_no,
    octet_length(content) AS byte_count,
    CASE
        WHEN try(decode(content)) IS NULL THEN 'unreadable'
        WHEN results.n > 0 THEN 'ok'
        ELSE 'no_results'
    END AS status,
    coalesce(page_counts.n, 0)::INT AS page_count, coalesce(results.n, 0) AS result_count
FROM report_files
LEFT JOIN page_counts USING (subject_id, path)
LEFT JOIN results USING (subject_id, path)
WHERE ends_with(path, '.pdf')
