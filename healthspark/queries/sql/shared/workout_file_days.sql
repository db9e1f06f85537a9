-- The days of each usable workout export.
SELECT file_id, file_name, modified_at, subject_id, date,
    try_cast(round(coalesce(sum(numbers[3]), 0)) AS INT) AS calories_burned,
    coalesce(sum(numbers[4]), 0) AS distance,
    try_cast(round(coalesce(sum(numbers[5]), 0)) AS INT) AS steps,
    count(texts[2])::INT AS activity_count
FROM {{shared/export_records}}
WHERE source = 'workouts' AND defect IS NULL AND date IS NOT NULL
GROUP BY ALL
