WITH loaded AS (
    SELECT * EXCLUDE (file_name, modified_at) FROM {{shared/workout_file_days}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY subject_id, date ORDER BY modified_at DESC, file_name DESC
    )
)
SELECT * EXCLUDE (created_at) FROM activity_daily ANTI JOIN loaded USING (subject_id, date)
UNION ALL BY NAME
SELECT * FROM loaded
