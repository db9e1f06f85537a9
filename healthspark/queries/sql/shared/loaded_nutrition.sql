-- The days that a load takes from the newest meal exports.
SELECT * EXCLUDE (file_id, file_name, modified_at), TIMESTAMP '2026-03-01' AS created_at
FROM {{shared/meal_file_days}} SEMI JOIN {{latest_export}} USING (file_id)
