WITH stored AS {{shared/stored_days}}, batch AS (
    SELECT 'nutrition_daily' AS table_name, subject_id, date, calories
    FROM {{shared/loaded_nutrition}}
    UNION ALL SELECT 'activity_daily', subject_id, date, NULL FROM {{shared/loaded_activity}}
    UNION ALL SELECT 'body_composition', subject_id, date, NULL FROM {{shared/loaded_body}}
), afterwards AS (
    SELECT table_name, subject_id, date, if(b.date IS NULL, s.calories, b.calories) AS calories,
        CASE WHEN s.date IS NULL THEN 'inserted' WHEN b.date IS NOT NULL THEN 'updated' END change
    FROM stored s FULL JOIN batch b USING (table_name, subject_id, date)
    UNION ALL
    SELECT 'lab_results', subject_id, test_date, NULL, NULL FROM lab_results
    UNION ALL
    SELECT 'lab_results', subject_id, test_date, NULL, 'inserted' FROM {{shared/loaded_labs}}
), extracted AS (
    SELECT 'lab_results' AS table_name, subject_id, count(*) AS results
    FROM {{shared/file_records}}
    GROUP BY subject_id
), expected AS (
    SELECT subject_id,
        unnest(['nutrition_daily', 'activity_daily', 'body_composition', 'lab_results']) table_name
    FROM (
        SELECT subject_id FROM afterwards
        UNION SELECT subject_id FROM export_files
        UNION SELECT subject_id FROM report_files
    )
)
SELECT subject_id, table_name,
    count(*) FILTER (change = 'inserted') AS inserted,
    count(*) FILTER (change = 'updated') AS updated,
    coalesce(results - inserted, 0) AS skipped,
    count(date) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
    CASE WHEN table_name = 'nutrition_daily' THEN
        count(*) FILTER (calories NOT BETWEEN 500 AND 5000)
    END AS calorie_anomalies
FROM expected
LEFT JOIN extracted USING (subject_id, table_name)
LEFT JOIN afterwards USING (subject_id, table_name)
GROUP BY subject_id, table_name, results
