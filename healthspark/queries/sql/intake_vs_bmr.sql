SELECT n.subject_id, n.date, calories, b.date AS bmr_date, bmr_kcal,
    calories::BIGINT - bmr_kcal AS surplus, calories < bmr_kcal AS below_bmr
FROM nutrition_daily n
ASOF LEFT JOIN (FROM body_composition WHERE bmr_kcal IS NOT NULL) b
    ON b.subject_id = n.subject_id AND b.date <= n.date
WHERE calories IS NOT NULL
