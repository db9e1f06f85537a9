SELECT subject_id, date, try_cast(round(sum(calories)) AS INT) AS calories,
    sum(COLUMNS(* EXCLUDE (subject_id, date, meal, calories))), count(meal)::INT AS meal_count
FROM {{shared/valid_meals}}
GROUP BY subject_id, date
