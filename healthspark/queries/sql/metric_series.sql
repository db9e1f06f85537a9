SELECT subject_id, date, metric, value
FROM (FROM {{shared/aged_timeline}} WHERE age <= 90)
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    calories_intake, calories_burned, net_calories, weight_lb, body_fat_pct, bmi,
    muscle_mass_lb, bmr_kcal, steps, distance
))
