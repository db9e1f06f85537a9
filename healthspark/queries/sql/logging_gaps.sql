WITH gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY subject_id, table_name ORDER BY date) - 1 AS gap
    FROM {{shared/stored_days}}
), streaks AS (
    SELECT *,
        max(if(gap = 0, NULL, date)) OVER (PARTITION BY subject_id, table_name ORDER BY date) began,
        date - began + 1 AS days_so_far
    FROM gaps
)
SELECT subject_id, table_name, count(*) AS logged_days,
    count(*) / (max(date) - min(date) + 1) AS coverage,
    count(DISTINCT began) AS streak_count, max(days_so_far)::INT AS longest_streak,
    first(began ORDER BY days_so_far DESC, began) AS longest_streak_start,
    coalesce(max(gap), 0)::INT AS longest_gap
FROM streaks
GROUP BY subject_id, table_name
