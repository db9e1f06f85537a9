SELECT file_id, subject_id, time_text, texts[2] AS activity_type, texts[3] AS calories_burned,
    texts[4] AS distance, texts[5] AS steps, texts[6] AS duration, note
FROM {{shared/export_records}}
WHERE source = 'workouts' AND record_no IS NOT NULL AND defect IS DISTINCT FROM 'malformed'
