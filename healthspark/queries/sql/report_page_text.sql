SELECT *
FROM (
    SELECT subject_id, path, modified_at,
        generate_subscripts(texts, 1)::INT AS page_no, unnest(texts) AS text
    FROM (SELECT *, string_split(try(decode(content)), chr(12)) AS texts FROM report_files)
    WHERE ends_with(path, '.pdf')
)
WHERE text <> ''
