SELECT subject_id, started_at::DATE AS date, activity_type,
    coalesce(sum(calories_burned), 0) AS calories_burned, coalesce(sum(distance), 0) AS distance,
    coalesce(sum(steps), 0) AS steps, count(duration) AS timed_count
FROM {{stage_workout_extract}}
WHERE activity_type IS NOT NULL
GROUP BY ALL
