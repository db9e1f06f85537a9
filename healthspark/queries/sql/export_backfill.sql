SELECT subject_id, date, file_id, count(*) OVER (PARTITION BY subject_id, date) AS versions,
    calories, fat_g, carbohydrates_g, protein_g, meal_count
FROM {{shared/meal_file_days}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_id, date ORDER BY modified_at DESC, file_name DESC
)
