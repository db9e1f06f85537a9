SELECT subject_id, date,
    steps, avg(steps) OVER (PARTITION BY subject_id) AS avg_steps,
    distance, avg(distance) OVER (PARTITION BY subject_id) AS avg_distance
FROM {{shared/aged_timeline}}
WHERE age <= 30
