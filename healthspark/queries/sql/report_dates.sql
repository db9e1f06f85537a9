WITH chosen_pages AS {{shared/given_pages}}
SELECT * EXCLUDE (modified_at) FROM {{shared/page_dates}}
