-- The records of every CSV export as lists of cells; record 1 is the header.
WITH token_lists AS (
    SELECT file_id, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10),
        '("(?:[^"]|"")*"?)?[^,\n]*(,|\n|$)'
    ) AS tokens
    FROM export_files
    WHERE ends_with(file_name, '.csv')
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM token_lists
), cells AS (
    SELECT *,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line_no,
        regexp_replace(token, '(,|\r?\n)$', '') AS raw,
        regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"(.*)', ['inside', 'after']) AS quoted
    FROM tokens
    WHERE token <> ''
)
SELECT file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS record_no,
    list(
        nullif(if(raw ^@ '"', replace(quoted.inside, '""', '"') || quoted.after, raw), '')
        ORDER BY token_no
    ) AS cells,
    bool_or(regexp_full_match(token, '"([^"]|"")*')) AS is_unclosed
FROM cells
GROUP BY file_id, line_no
HAVING count(*) > 1 OR min(raw) <> ''
