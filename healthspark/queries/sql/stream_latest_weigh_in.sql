SELECT subject_id, date, entry_id, measured_at, weight_lb, bmi, body_fat_pct,
    (weight_lb NOT BETWEEN 140 AND 300 OR body_fat_pct NOT BETWEEN 3 AND 25) IS TRUE AS is_outlier
FROM {{latest_weigh_in_per_day}}
