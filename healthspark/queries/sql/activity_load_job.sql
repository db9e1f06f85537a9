WITH batch AS {{shared/loaded_activity}}
SELECT * FROM activity_daily ANTI JOIN batch USING (subject_id, date)
UNION ALL BY NAME
SELECT * FROM batch
