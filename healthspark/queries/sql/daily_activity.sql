SELECT subject_id, started_at::DATE AS date,
    try_cast(round(coalesce(sum(calories_burned), 0)) AS INT) AS calories_burned,
    coalesce(sum(distance), 0) AS distance,
    try_cast(round(coalesce(sum(steps), 0)) AS INT) AS steps,
    count(activity_type)::INT AS activity_count
FROM {{stage_workout_extract}}
GROUP BY ALL
