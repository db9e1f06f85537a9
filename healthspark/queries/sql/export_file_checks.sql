SELECT file_id, subject_id, source,
    coalesce(defect, if(count(date) = 0, 'no_valid_rows', 'ok')) AS status,
    if(defect = 'missing_columns', array_to_string(list_sort(missing), '|'), NULL) missing_headers,
    if(defect IS NULL, count(record_no), NULL) AS record_count,
    if(defect IS NULL, count(record_no) - count(date), NULL) AS invalid_dates
FROM {{shared/export_records}}
GROUP BY file_id, subject_id, source, defect, missing
