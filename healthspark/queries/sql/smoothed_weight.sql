WITH RECURSIVE weighed AS (
    SELECT subject_id, date, weight_lb,
        row_number() OVER (PARTITION BY subject_id ORDER BY date) AS place
    FROM body_composition
    WHERE weight_lb IS NOT NULL
), trend AS (
    SELECT *, weight_lb AS trend_lb FROM weighed WHERE place = 1
    UNION ALL
    SELECT w.*,
        pow(0.9, w.date - t.date) * t.trend_lb + (1 - pow(0.9, w.date - t.date)) * w.weight_lb
    FROM trend t JOIN weighed w ON w.subject_id = t.subject_id AND w.place = t.place + 1
)
SELECT subject_id, date, weight_lb, trend_lb FROM trend
