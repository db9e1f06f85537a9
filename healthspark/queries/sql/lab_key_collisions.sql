SELECT subject_id, test_date, test_name, count(*) AS result_count,
    count(DISTINCT panel_name) AS panel_count,
    first(panel_name ORDER BY path, page_no, line_no) AS first_panel
FROM {{lab_records}}
GROUP BY ALL
HAVING panel_count > 1
