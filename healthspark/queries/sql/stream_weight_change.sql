WITH days AS (
    SELECT subject_id, date, first(weight_lb ORDER BY measured_at DESC, entry_id DESC) AS weight_lb
    FROM {{shared/valid_weigh_ins}}
    WHERE weight_lb IS NOT NULL
    GROUP BY subject_id, date
)
SELECT subject_id, date AS latest_date, weight_lb, lead(date) OVER newest_first AS previous_date,
    weight_lb - lead(weight_lb) OVER newest_first AS weight_change
FROM days
WINDOW newest_first AS (PARTITION BY subject_id ORDER BY date DESC)
QUALIFY row_number() OVER newest_first = 1
