WITH chosen_pages AS {{shared/given_pages}}
SELECT * EXCLUDE (modified_at, reject_reason) FROM {{shared/page_records}}
