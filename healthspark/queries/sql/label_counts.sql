SELECT source, subject_id, label, count(*) AS row_count,
    row_number() OVER (PARTITION BY source, subject_id ORDER BY count(*) DESC, label)::INT AS place
FROM (
    SELECT 'meals' AS source, subject_id, meal AS label FROM {{shared/valid_meals}}
    UNION ALL
    SELECT 'workouts', subject_id, activity_type FROM {{stage_workout_extract}}
)
WHERE label IS NOT NULL
GROUP BY source, subject_id, label
