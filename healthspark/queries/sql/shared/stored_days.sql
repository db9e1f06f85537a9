-- The keys of the three daily tables.
SELECT 'nutrition_daily' AS table_name, subject_id, date, calories FROM nutrition_daily
UNION ALL SELECT 'activity_daily', subject_id, date, NULL FROM activity_daily
UNION ALL SELECT 'body_composition', subject_id, date, NULL FROM body_composition
