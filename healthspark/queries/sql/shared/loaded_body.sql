-- The days that a load takes from the newest scale exports.
SELECT subject_id, date, numbers[2] AS weight_lb, numbers[3] AS bmi, numbers[4] AS body_fat_pct,
    numbers[5] AS fat_free_body_weight_lb, numbers[6] AS subcutaneous_fat_pct,
    numbers[7] AS visceral_fat, numbers[8] AS body_water_pct, numbers[9] AS skeletal_muscle_pct,
    numbers[10] AS muscle_mass_lb, numbers[11] AS bone_mass_lb, numbers[12] AS protein_pct,
    try_cast(round(numbers[13]) AS INT) AS bmr_kcal,
    try_cast(round(numbers[14]) AS INT) AS metabolic_age,
    TIMESTAMP '2026-03-01' AS created_at
FROM {{shared/export_records}} SEMI JOIN {{latest_export}} USING (file_id)
WHERE source = 'weigh_ins' AND defect IS NULL AND date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_id, date
    ORDER BY parsed_at DESC, list_transform(numbers[2:], lambda n: coalesce(n, '-inf'::DOUBLE)) DESC
)
