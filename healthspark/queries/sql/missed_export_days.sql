WITH delivered AS (
    SELECT file_id, subject_id, source, date FROM {{shared/export_records}}
    WHERE defect IS NULL AND date IS NOT NULL
), missed AS (
    SELECT subject_id, source, date FROM delivered
    EXCEPT SELECT subject_id, source, date FROM delivered
        SEMI JOIN {{latest_export}} USING (file_id)
    EXCEPT SELECT subject_id, 'meals', date FROM nutrition_daily
    EXCEPT SELECT subject_id, 'workouts', date FROM activity_daily
    EXCEPT SELECT subject_id, 'weigh_ins', date FROM body_composition
)
SELECT subject_id, source, count(*) AS missed_days, min(date) AS first_date, max(date) AS last_date
FROM missed
GROUP BY ALL
