WITH numeric_results AS (
    SELECT subject_id, test_date, test_name, result_value,
        lag(result_value) OVER (PARTITION BY subject_id, test_name ORDER BY test_date)
            AS previous_value
    FROM lab_results
    WHERE result_value IS NOT NULL
), visits AS (
    SELECT DISTINCT subject_id, test_date FROM numeric_results
), diet AS (
    SELECT v.*, count(date) AS nutrition_days, avg(calories) AS avg_calories,
        avg(sugar) AS avg_sugar, avg(saturated_fat) AS avg_saturated_fat
    FROM visits v LEFT JOIN nutrition_daily n
        ON n.subject_id = v.subject_id AND date BETWEEN test_date - 30 AND test_date - 1
    GROUP BY ALL
), exercise AS (
    SELECT v.*, avg(steps) AS avg_steps
    FROM visits v LEFT JOIN activity_daily a
        ON a.subject_id = v.subject_id AND date BETWEEN test_date - 30 AND test_date - 1
    GROUP BY ALL
), weights AS (
    SELECT v.*, date AS weight_date, weight_lb
    FROM visits v ASOF LEFT JOIN (FROM body_composition WHERE weight_lb IS NOT NULL) b
        ON b.subject_id = v.subject_id AND date <= test_date
)
SELECT *
FROM numeric_results
JOIN diet USING (subject_id, test_date)
JOIN exercise USING (subject_id, test_date)
JOIN weights USING (subject_id, test_date)
