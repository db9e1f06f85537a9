WITH once AS (
    SELECT table_name, sum(COLUMNS('^(inserted|updated|skipped|total_rows)$'))::BIGINT
    FROM {{full_refresh_job}}
    GROUP BY table_name
)
SELECT 'restarted' AS attempt, * FROM once
UNION ALL
SELECT 'repeated', table_name, 0,
    if(table_name = 'lab_results', 0, updated + inserted),
    if(table_name = 'lab_results', skipped + inserted, 0),
    total_rows
FROM once
