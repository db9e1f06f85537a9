SELECT source, entry_id, subject_id, parsed_at, date, date::VARCHAR AS day_text
FROM {{shared/dated_entries}}
