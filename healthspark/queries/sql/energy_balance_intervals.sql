WITH intervals AS (
    SELECT subject_id, date, lag(date) OVER by_date AS previous_date,
        weight_lb - lag(weight_lb) OVER by_date AS weight_change
    FROM body_composition
    WHERE weight_lb IS NOT NULL
    WINDOW by_date AS (PARTITION BY subject_id ORDER BY date)
)
SELECT i.subject_id, i.date, previous_date, (i.date - previous_date)::INT AS gap_days,
    weight_change, count(calories_intake) AS logged_days,
    coalesce(sum(calories_intake), 0)::BIGINT AS total_intake,
    coalesce(sum(calories_burned), 0)::BIGINT AS total_burned,
    sum(net_calories)::BIGINT AS total_net
FROM intervals i
JOIN {{daily_timeline}} t
    ON t.subject_id = i.subject_id AND t.date > i.previous_date AND t.date <= i.date
GROUP BY ALL
