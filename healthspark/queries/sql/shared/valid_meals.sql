-- Validly dated meals, with 0 for every missing nutrient.
SELECT subject_id, date, meal,
    if(
        isfinite(COLUMNS(* EXCLUDE (subject_id, date, meal))),
        COLUMNS(* EXCLUDE (subject_id, date, meal)),
        0
    )
FROM (
    SELECT * EXCLUDE (entry_id, received_at, time_text, note), {{shared/parsed_time}}::DATE AS date
    FROM meal_entries
)
WHERE date IS NOT NULL
