SELECT * FROM nutrition_daily
UNION ALL BY NAME
SELECT * FROM nutrition_daily_old ANTI JOIN nutrition_daily USING (subject_id, date)
