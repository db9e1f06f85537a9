WITH batch AS {{shared/loaded_nutrition}}
SELECT * FROM nutrition_daily ANTI JOIN batch USING (subject_id, date)
UNION ALL BY NAME
SELECT * FROM batch
