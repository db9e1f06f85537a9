SELECT subject_id, started_at::DATE AS date,
    try_cast(round(coalesce(sum(calories_burned), 0)) AS BIGINT) AS calories_burned,
    coalesce(sum(distance), 0) AS distance,
    try_cast(round(coalesce(sum(steps), 0)) AS BIGINT) AS steps,
    count(activity_type) AS activity_count
FROM (SELECT DISTINCT * FROM {{stage_workout_extract}})
GROUP BY ALL
