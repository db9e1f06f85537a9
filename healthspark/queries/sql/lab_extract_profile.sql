SELECT subject_id, count(*) AS result_count, count(*) FILTER (is_abnormal) AS abnormal_count,
    count(DISTINCT path) AS report_count, min(test_date) AS first_date, max(test_date) AS last_date,
    count(DISTINCT test_name) AS distinct_tests, count(DISTINCT panel_name) AS distinct_panels,
    list_sort(list(DISTINCT panel_name)) AS panels
FROM {{lab_records}}
GROUP BY subject_id
