-- Every result line of chosen_pages with its header and all of its parts.
WITH lines AS (
    SELECT *,
        last_value(if(kind = 'header', {'page': page_no, 'no': line_no, 'text': line}, NULL)
            IGNORE NULLS) OVER (PARTITION BY subject_id, path ORDER BY page_no, line_no) AS header,
        regexp_replace(test_info, '[\t-\r\x85\pZ]', ' ', 'g') AS lhs,
        regexp_replace(ref_info, '[\t-\r\x85\pZ]', ' ', 'g') AS rhs
    FROM {{shared/page_lines}}
), matched AS (
    SELECT *,
        regexp_extract(lhs, '(\d+\.?\d*) *([HL]?)$', 0) AS tail,
        regexp_extract(tail, '^0*(\d*)\.?(\d*?)0*( |H|L|$)', ['whole', 'fraction']) AS digits,
        nullif(regexp_extract(lhs, '[HL]$'), '') AS letter,
        regexp_split_to_array(lhs, ' +') AS words,
        regexp_extract(rhs, '(\d+\.?\d*) *- *(\d+\.?\d*)', ['low', 'high']) AS both_bounds,
        regexp_extract(rhs, '> *(?:OR *= *)?(\d+\.?\d*)', 1) AS low_only,
        regexp_extract(rhs, '< *=? *(\d+\.?\d*)', 1) AS high_only,
        CASE
            WHEN tail <> '' THEN 'number'
            WHEN letter IS NOT NULL AND (NOT is_strict OR lhs[-2] = ' ') THEN 'flag'
            WHEN len(words) > 1 AND length(words[-1]) < 20 AND regexp_matches(words[-1], '\p{Lu}')
                AND NOT regexp_matches(words[-1], '\p{Ll}') THEN 'word'
            ELSE 'none'
        END AS rule
    FROM lines
    WHERE kind = 'result'
)
SELECT subject_id, path, page_no, line_no,
    coalesce(header.text, 'Uncategorized') AS panel_name,
    header.page AS header_page_no, header.no AS header_line_no,
    rule,
    regexp_replace(
        CASE rule
            WHEN 'number' THEN left(test_info, length(test_info) - length(tail))
            WHEN 'flag' THEN left(test_info, length(test_info) - 1)
            WHEN 'word' THEN array_to_string(words[:-2], ' ')
        END, {{shared/outer_space}}, '', 'g'
    ) AS test_name,
    try_cast(rtrim(tail, ' HL') AS DOUBLE) AS result_value,
    CASE rule
        WHEN 'number' THEN concat_ws(
            ' ',
            coalesce(nullif(digits.whole, ''), '0') || '.'
                || coalesce(nullif(digits.fraction, ''), '0'),
            letter
        )
        WHEN 'word' THEN words[-1]
    END AS result_text,
    if(rule IN ('number', 'flag'), letter, NULL) AS result_flag,
    nullif(regexp_extract(
        rhs,
        'mg/dL|g/dL|mmol/L|mIU/L|uIU/mL|pg/mL|ng/dL|ng/mL|mcg/dL|U/L|%|'
            || 'Thousand/uL|Million/uL|cells/uL|fL|pg|AU/mL|Index'
    ), '') AS result_unit,
    ref_info AS reference_range_text,
    try_cast(if(both_bounds.low <> '', both_bounds.low, low_only) AS DOUBLE) AS reference_range_low,
    try_cast(
        CASE WHEN both_bounds.high <> '' THEN both_bounds.high WHEN low_only = '' THEN high_only END
        AS DOUBLE
    ) AS reference_range_high
FROM matched
