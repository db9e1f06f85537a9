-- The classified lines of chosen_pages.
WITH pieces AS (
    SELECT *, unnest(string_split(text, chr(10))) AS raw,
        generate_subscripts(string_split(text, chr(10)), 1)::INT AS line_no
    FROM chosen_pages
    WHERE text <> ''
), stripped AS (
    SELECT *, regexp_replace(raw, {{shared/outer_space}}, '', 'g') AS line,
        list_transform(
            string_split(line, 'Reference Range:'),
            lambda side: regexp_replace(side, {{shared/outer_space}}, '', 'g')
        ) AS sides
    FROM pieces
)
SELECT subject_id, path, page_no, line_no, line,
    CASE
        WHEN length(line) > 5 AND NOT (is_strict AND len(sides) > 1) AND len(list_filter([
            'LIPID PANEL', 'COMPREHENSIVE METABOLIC PANEL', 'CBC (INCLUDES DIFF/PLT)',
            'TSH+FREE T4', 'TSH W/REFLEX', 'HEMOGLOBIN A1C', 'INSULIN', 'ZINC',
            'VITAMIN B12/FOLATE', 'URINALYSIS', 'HIV', 'MEASLES', 'MUMPS', 'RUBELLA', 'MMR'
        ], lambda keyword: contains(upper(line), keyword))) > 0 THEN 'header'
        WHEN length(line) < 10
            OR regexp_matches(line, '^(Analyte|DOB:|Value|Report|Sex:|Phone:)')
            OR regexp_matches(lower(line), 'http|guidelines|control in|standards of')
            THEN 'boilerplate'
        WHEN len(sides) = 2 THEN 'result'
        ELSE 'other'
    END AS kind,
    if(kind = 'result', sides[1], NULL) AS test_info,
    if(kind = 'result', sides[2], NULL) AS ref_info,
    is_strict
FROM stripped
