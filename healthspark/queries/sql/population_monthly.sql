WITH subject_months AS (
    SELECT subject_id, date_trunc('month', date)::DATE AS month_start, arg_max(bmi, date) AS bmi,
        avg(calories_intake) AS calories, avg(steps) AS steps
    FROM {{daily_timeline}}
    GROUP BY ALL
), lab_months AS (
    SELECT subject_id, date_trunc('month', test_date)::DATE AS month_start,
        count(*) AS results, count(*) FILTER (is_abnormal) AS abnormal
    FROM lab_results
    GROUP BY ALL
)
SELECT month_start, coalesce({{shared/bmi_band}}, 'Unknown') AS bmi_band, count(*) AS subjects,
    avg(calories) AS avg_calories, avg(steps) AS avg_steps,
    coalesce(sum(results), 0)::BIGINT AS lab_tests,
    coalesce(sum(abnormal), 0)::BIGINT AS abnormal_tests
FROM subject_months LEFT JOIN lab_months USING (subject_id, month_start)
GROUP BY ALL
