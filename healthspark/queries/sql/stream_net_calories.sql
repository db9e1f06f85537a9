WITH burn AS (
    SELECT subject_id, started_at::DATE AS date,
        try_cast(round(coalesce(sum(calories_burned), 0)) AS BIGINT) AS calories_burned
    FROM {{stage_workout_extract}}
    GROUP BY ALL
)
SELECT subject_id, date, calories AS calories_intake, calories_burned,
    coalesce(calories, 0) - coalesce(calories_burned, 0) AS net_calories
FROM {{stream_daily_nutrition}} FULL JOIN burn USING (subject_id, date)
