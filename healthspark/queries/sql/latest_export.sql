WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id, source) AS candidates
    FROM export_files
    WHERE ends_with(file_name, '.csv')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subject_id, source ORDER BY modified_at DESC, file_name DESC
    )
)
SELECT subject_id, source, coalesce(candidates, 0) AS csv_files, file_id, file_name, modified_at
FROM (SELECT DISTINCT subject_id, source FROM export_files)
LEFT JOIN newest USING (subject_id, source)
