WITH compared AS (
    SELECT coalesce(lab_name, '') AS laboratory, test_name,
        result_value IS NOT NULL
            AND coalesce(reference_range_low, reference_range_high) IS NOT NULL
            AND (reference_range_low > reference_range_high) IS NOT TRUE AS ok,
        CASE
            WHEN result_value > reference_range_high THEN 'H'
            WHEN result_value < reference_range_low THEN 'L'
            ELSE '-'
        END || if(result_flag IN ('H', 'L'), result_flag, '-') AS flags
    FROM lab_results
)
SELECT laboratory AS lab_name, test_name, count(*) AS result_count, count(*) FILTER (ok) AS checked,
    count(*) FILTER (ok AND flags IN ('HH', 'LL', '--')) AS agreed,
    count(*) FILTER (ok AND flags IN ('H-', 'L-')) AS unflagged,
    count(*) FILTER (ok AND flags IN ('-H', '-L')) AS overflagged,
    count(*) FILTER (ok AND flags IN ('HL', 'LH')) AS opposite
FROM compared
GROUP BY ALL
