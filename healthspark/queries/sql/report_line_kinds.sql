WITH chosen_pages AS {{shared/given_pages}}
SELECT * EXCLUDE (is_strict) FROM {{shared/page_lines}}
