SELECT request_id, w.subject_id, day_count,
    avg(calories_intake) AS avg_calories_intake, avg(protein) AS avg_protein, avg(fat) AS avg_fat,
    avg(carbs) AS avg_carbs, avg(fiber) AS avg_fiber, avg(sugar) AS avg_sugar,
    avg(calories_burned) AS avg_calories_burned, avg(net_calories) AS avg_net_calories,
    avg(distance) AS avg_distance, avg(steps) AS avg_steps, avg(weight_lb) AS avg_weight_lb,
    avg(bmi) AS avg_bmi, avg(body_fat_pct) AS avg_body_fat_pct,
    avg(muscle_mass_lb) AS avg_muscle_mass_lb
FROM {{request_windows}} w LEFT JOIN {{shared/request_days}} USING (request_id)
WHERE window_start IS NOT NULL
GROUP BY ALL
