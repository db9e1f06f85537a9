SELECT test_name, count(*) AS approx_count, (SELECT count(*) FROM lab_results) AS total_rows
FROM lab_results
GROUP BY test_name
HAVING 100 * count(*) >= (SELECT count(*) FROM lab_results)
