SELECT * REPLACE (
    try_cast(round(bmr_kcal) AS INT) AS bmr_kcal,
    try_cast(round(metabolic_age) AS INT) AS metabolic_age
)
FROM {{shared/valid_weigh_ins}}
QUALIFY 1 = row_number() OVER (
    PARTITION BY subject_id, date ORDER BY measured_at DESC, entry_id DESC
)
