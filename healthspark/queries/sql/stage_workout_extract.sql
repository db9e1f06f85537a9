SELECT entry_id, subject_id, started_at, activity_type,
    n[1] AS calories_burned, n[2] AS distance, n[3] AS steps, duration
FROM (
    SELECT *, {{shared/parsed_time}} AS started_at,
        list_transform([calories_burned, distance, steps], lambda cell: {{shared/parsed_number}}) n
    FROM workout_entries
)
WHERE started_at IS NOT NULL
