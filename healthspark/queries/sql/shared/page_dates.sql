-- The test date of each report in chosen_pages.
WITH reports AS (
    SELECT subject_id, path, max(modified_at) AS modified_at,
        list_transform(
            string_split(regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', ''), '_'),
            lambda piece: if(regexp_full_match(piece, '\d+'), try_cast(piece AS INT), NULL)
        ) AS n
    FROM chosen_pages
    GROUP BY subject_id, path
), named AS (
    SELECT *,
        CASE WHEN n[4] < 50 THEN n[4] + 2000 WHEN n[4] < 100 THEN n[4] + 1900 ELSE n[4] END AS y,
        if(y <= 9999, try_cast(printf('%04d-%02d-%02d', y, n[2], n[3]) AS DATE), NULL) AS in_name
    FROM reports
)
SELECT subject_id, path, coalesce(in_name, modified_at::DATE) AS test_date,
    if(in_name IS NULL, 'modified', 'name') AS date_source, modified_at
FROM named
