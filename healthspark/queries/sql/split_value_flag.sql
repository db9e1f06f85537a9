SELECT subject_id, path, page_no, line_no,
    try_cast(regexp_extract(rest, '^(\d+\.?\d*)[\t-\r\x85\pZ]*[HL]?$', 1) AS DOUBLE) result_value,
    nullif(regexp_extract(rest, '[HL]$'), '') AS result_flag,
    nullif(rest, '') AS result_text
FROM (
    SELECT *, regexp_replace(line[7:], {{shared/outer_space}}, '', 'g') AS rest
    FROM {{report_line_kinds}}
    WHERE starts_with(line, 'Value:')
)
