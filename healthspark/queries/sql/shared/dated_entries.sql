-- The rows of all three feeds with their parsed time, invalid ones included.
SELECT *, {{shared/parsed_time}} AS parsed_at, parsed_at::DATE AS date
FROM (
    SELECT 'meals' AS source, 'nutrition_daily' AS table_name,
        entry_id, subject_id, received_at, time_text
    FROM meal_entries
    UNION ALL
    SELECT 'workouts', 'activity_daily', entry_id, subject_id, received_at, time_text
    FROM workout_entries
    UNION ALL
    SELECT 'weigh_ins', 'body_composition', entry_id, subject_id, received_at, time_text
    FROM weigh_in_entries
)
