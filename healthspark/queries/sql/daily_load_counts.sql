WITH batch AS (
    SELECT DISTINCT table_name, subject_id, date FROM {{shared/dated_entries}}
    WHERE date IS NOT NULL
)
SELECT table_name, subject_id, count(b.date) AS batch_days,
    count(*) FILTER (s.date IS NULL) AS inserted,
    count(*) FILTER (s.date = b.date) AS updated,
    count(*) FILTER (b.date IS NULL) AS untouched
FROM batch b FULL JOIN {{shared/stored_days}} s USING (table_name, subject_id, date)
GROUP BY ALL
