WITH batch AS {{shared/loaded_body}}
SELECT * FROM body_composition ANTI JOIN batch USING (subject_id, date)
UNION ALL BY NAME
SELECT * FROM batch
