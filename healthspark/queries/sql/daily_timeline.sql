SELECT subject_id, date, calories AS calories_intake, protein_g AS protein, fat_g AS fat,
    carbohydrates_g AS carbs, fiber, sugar, saturated_fat, polyunsaturated_fat,
    monounsaturated_fat, trans_fat, cholesterol, sodium_mg, potassium, vitamin_a, vitamin_c,
    calcium, iron, meal_count,
    a.* EXCLUDE (subject_id, date, created_at),
    b.* EXCLUDE (subject_id, date, created_at),
    coalesce(calories, 0)::BIGINT - coalesce(calories_burned, 0) AS net_calories
FROM nutrition_daily
FULL JOIN activity_daily a USING (subject_id, date)
FULL JOIN body_composition b USING (subject_id, date)
