-- The days of each usable meal export.
SELECT file_id, file_name, modified_at, subject_id, date,
    try_cast(round(sum(n[3])) AS INT) AS calories,
    sum(n[4]) AS fat_g, sum(n[5]) AS saturated_fat, sum(n[6]) AS polyunsaturated_fat,
    sum(n[7]) AS monounsaturated_fat, sum(n[8]) AS trans_fat, sum(n[9]) AS cholesterol,
    sum(n[10]) AS carbohydrates_g, sum(n[11]) AS protein_g, sum(n[12]) AS fiber,
    sum(n[13]) AS sugar, sum(n[14]) AS sodium_mg, sum(n[15]) AS potassium,
    sum(n[16]) AS vitamin_a, sum(n[17]) AS vitamin_c, sum(n[18]) AS calcium, sum(n[19]) AS iron,
    count(texts[2])::INT AS meal_count
FROM (
    SELECT *, list_transform(numbers, lambda number: coalesce(number, 0)) AS n
    FROM {{shared/export_records}}
    WHERE source = 'meals' AND defect IS NULL AND date IS NOT NULL
)
GROUP BY ALL
