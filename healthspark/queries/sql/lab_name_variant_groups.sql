WITH RECURSIVE spellings AS (
    SELECT test_name, count(*) AS row_count,
        regexp_replace(upper(test_name), '[^\pL\p{Nd}]', '', 'g') AS form
    FROM lab_results
    GROUP BY test_name
), neighbours AS (
    SELECT test_name, form AS near_form FROM spellings WHERE form <> ''
    UNION
    SELECT test_name, left(form, place) || substr(form, place + 2)
    FROM (SELECT *, unnest(range(length(form))) AS place FROM spellings WHERE length(form) >= 6)
), links AS (
    SELECT unnest([n.test_name, s.test_name]) AS a, unnest([s.test_name, n.test_name]) AS b
    FROM neighbours n JOIN spellings s ON s.form = n.near_form
), reachable AS (
    SELECT test_name, row_count, test_name AS member FROM spellings
    UNION
    SELECT test_name, row_count, b FROM reachable JOIN links ON a = member
)
SELECT r.test_name, r.row_count,
    first(member ORDER BY m.row_count DESC, member) AS canonical_name,
    count(*) AS group_size, sum(m.row_count)::BIGINT AS group_rows
FROM reachable r JOIN spellings m ON m.test_name = r.member
GROUP BY r.test_name, r.row_count
