SELECT subject_id, date, calorie_type, calories
FROM {{daily_timeline}}
UNPIVOT INCLUDE NULLS (
    calories FOR calorie_type IN (calories_intake, calories_burned, net_calories)
)
