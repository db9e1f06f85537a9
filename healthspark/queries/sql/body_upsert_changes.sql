WITH stored AS (
    FROM (SELECT * EXCLUDE (created_at) FROM body_composition)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (subject_id, date))))
), batch AS (
    FROM (SELECT * EXCLUDE (entry_id, measured_at) FROM {{latest_weigh_in_per_day}})
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (subject_id, date))))
)
SELECT subject_id, date, column_name, old_value, new_value
FROM stored JOIN batch USING (subject_id, date, column_name)
WHERE old_value IS DISTINCT FROM new_value
