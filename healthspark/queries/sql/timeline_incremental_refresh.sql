WITH batch AS {{daily_activity}}, activity AS (
    SELECT *, true AS in_batch FROM batch
    UNION ALL BY NAME
    SELECT * FROM activity_daily ANTI JOIN batch USING (subject_id, date)
), known AS (
    SELECT DISTINCT subject_id, date, true AS was_stored FROM {{shared/stored_days}}
)
SELECT subject_id, date, calories AS calories_intake, calories_burned, distance, steps,
    activity_count, weight_lb,
    coalesce(calories, 0)::BIGINT - coalesce(calories_burned, 0) AS net_calories,
    CASE WHEN in_batch IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'added' END AS change
FROM nutrition_daily
FULL JOIN activity USING (subject_id, date)
FULL JOIN body_composition USING (subject_id, date)
LEFT JOIN known USING (subject_id, date)
