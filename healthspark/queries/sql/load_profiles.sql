WITH records AS (
    SELECT subject_id, source, texts[2] AS own_label, date
    FROM {{shared/export_records}} SEMI JOIN {{latest_export}} USING (file_id)
    WHERE source <> 'weigh_ins' AND defect IS NULL AND date IS NOT NULL
    UNION ALL BY NAME
    SELECT subject_id, 'weigh_ins' AS source, date, weight_lb FROM {{shared/loaded_body}}
    UNION ALL BY NAME
    SELECT subject_id, 'labs' AS source, panel_name AS own_label, test_date AS date, test_name,
        is_abnormal
    FROM {{shared/file_records}}
), labelled AS (
    SELECT '' AS label, * FROM records
    UNION ALL
    SELECT own_label, * FROM records WHERE own_label IS NOT NULL
)
SELECT subject_id, source, label, count(*) AS row_count,
    min(date) AS first_date, max(date) AS last_date,
    min(weight_lb) AS min_weight_lb, max(weight_lb) AS max_weight_lb,
    if(source = 'labs', count(DISTINCT test_name), NULL) AS distinct_tests,
    if(source = 'labs', count(*) FILTER (is_abnormal), NULL) AS abnormal_count
FROM labelled
GROUP BY subject_id, source, label
