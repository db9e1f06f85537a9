-- Every record of every CSV export, its cells in the order of the needed headers.
-- A file without records has one row with a null record_no.
WITH needed (source, headers, note_header) AS (
    VALUES
        ('meals', [
            'Date', 'Meal', 'Calories', 'Fat (g)', 'Saturated Fat', 'Polyunsaturated Fat',
            'Monounsaturated Fat', 'Trans Fat', 'Cholesterol', 'Carbohydrates (g)', 'Protein (g)',
            'Fiber', 'Sugar', 'Sodium (mg)', 'Potassium', 'Vitamin A', 'Vitamin C', 'Calcium',
            'Iron'
        ], 'Note'),
        ('workouts', ['Date', 'Activity Type', 'Calories', 'Distance', 'Steps', 'Time'], 'Title'),
        ('weigh_ins', [
            'Time of Measurement', 'Weight(lb)', 'BMI', 'Body Fat(%)', 'Fat-free Body Weight(lb)',
            'Subcutaneous Fat(%)', 'Visceral Fat', 'Body Water(%)', 'Skeletal Muscle(%)',
            'Muscle Mass(lb)', 'Bone Mass(lb)', 'Protein(%)', 'BMR(kcal)', 'Metabolic Age'
        ], 'Remarks')
), records AS MATERIALIZED {{shared/csv_records}}, shapes AS (
    SELECT file_id, arg_min(cells, record_no) AS header,
        bool_or(is_unclosed) OR max(len(cells)) > len(header) AS is_malformed
    FROM records
    GROUP BY file_id
), picked AS (
    SELECT file_id, subject_id, source, file_name, modified_at, record_no,
        list_filter(headers, lambda name: list_position(header, name) IS NULL) AS missing,
        CASE
            WHEN header IS NULL THEN 'empty'
            WHEN is_malformed THEN 'malformed'
            WHEN len(missing) > 0 THEN 'missing_columns'
        END AS defect,
        list_transform(headers, lambda name: cells[list_position(header, name)]) AS texts,
        texts[1] AS time_text,
        cells[list_position(header, note_header)] AS note
    FROM export_files
    JOIN needed USING (source)
    LEFT JOIN shapes USING (file_id)
    LEFT JOIN (FROM records WHERE record_no > 1) USING (file_id)
    WHERE ends_with(file_name, '.csv')
)
SELECT *, {{shared/parsed_time}} AS parsed_at, parsed_at::DATE AS date,
    list_transform(texts, lambda cell: {{shared/parsed_number}}) AS numbers
FROM picked
