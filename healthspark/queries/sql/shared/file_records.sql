-- The normalised results of the report files.
WITH chosen_pages AS (SELECT *, false AS is_strict FROM {{report_page_text}})
SELECT * REPLACE (
    coalesce(result_text, '') AS result_text,
    coalesce(result_flag, '') AS result_flag,
    coalesce(result_unit, '') AS result_unit
)
FROM {{shared/page_records}}
