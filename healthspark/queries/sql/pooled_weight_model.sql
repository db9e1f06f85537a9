WITH days AS (
    FROM {{daily_timeline}} WHERE weight_lb IS NOT NULL AND calories_intake IS NOT NULL
), examples AS (
    SELECT d.date < DATE '2025-07-01' AS trains, round(d.weight_lb - p.weight_lb, 6) AS y,
        d.net_calories AS x, p.net_calories AS z
    FROM days d JOIN days p ON p.subject_id = d.subject_id AND p.date = d.date - 1
    WHERE abs(y) <= 10
), model AS (
    SELECT count(*) AS train_count,
        var_pop(x) * var_pop(z) - covar_pop(x, z) ** 2 AS spread,
        if(spread > 1e-12 * var_pop(x) * var_pop(z), spread, NULL) AS determinant,
        (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) / determinant AS bx,
        (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) / determinant AS bz,
        avg(y) - bx * avg(x) - bz * avg(z) AS intercept,
        if(determinant IS NULL, NULL, avg(y)) AS mean_y
    FROM examples
    WHERE trains
)
SELECT train_count, count(y) AS test_count, intercept, bx AS coef_net, bz AS coef_previous_net,
    sqrt(avg((y - intercept - bx * x - bz * z) ** 2)) AS test_rmse,
    sqrt(avg((y - mean_y) ** 2)) AS baseline_rmse
FROM model LEFT JOIN examples ON NOT trains
GROUP BY train_count, intercept, bx, bz
