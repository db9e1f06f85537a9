WITH means AS (
    SELECT subject_id, metric, avg(value) AS mean_value,
        if(contains(metric, 'calories') OR metric = 'steps', 1000000, 100000) AS step,
        abs(round(mean_value * 1000000))::HUGEINT AS millionths
    FROM (FROM {{shared/aged_timeline}} WHERE age <= 7)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (
        calories_intake, protein, fat, carbs, fiber, sugar, calories_burned, net_calories,
        distance, steps, weight_lb, bmi, body_fat_pct, muscle_mass_lb
    ))
    GROUP BY subject_id, metric
), printed AS (
    SELECT *,
        millionths // step + (2 * (millionths % step) + millionths // step % 2 > step)::INT AS units
    FROM means
)
SELECT subject_id, metric, mean_value,
    coalesce(
        if(mean_value < 0 AND units > 0, '-', '')
            || if(step = 1000000, units::VARCHAR, units // 10 || '.' || units % 10),
        'N/A'
    ) AS shown
FROM printed
