-- Validly dated weigh-ins, with null for every missing measurement.
SELECT subject_id, measured_at::DATE AS date, entry_id, measured_at,
    if(
        isfinite(COLUMNS(* EXCLUDE (subject_id, entry_id, measured_at))),
        COLUMNS(* EXCLUDE (subject_id, entry_id, measured_at)),
        NULL
    )
FROM (
    SELECT * EXCLUDE (received_at, time_text, note), {{shared/parsed_time}} AS measured_at
    FROM weigh_in_entries
)
WHERE measured_at IS NOT NULL
