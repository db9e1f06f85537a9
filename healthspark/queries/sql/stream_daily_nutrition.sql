SELECT subject_id, date, try_cast(round(sum(calories)) AS BIGINT) AS calories, sum(fat_g) AS fat_g,
    sum(carbohydrates_g) AS carbohydrates_g, sum(protein_g) AS protein_g, count(meal) AS meal_count,
    round(sum(calories)) NOT BETWEEN 500 AND 5000 AS is_anomaly
FROM {{shared/valid_meals}}
GROUP BY subject_id, date
