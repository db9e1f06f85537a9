"""DuckDB reference implementations of some corpus queries, used as test oracles."""

import string


def ascii_lower_sql(expr: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters A to Z in ``expr``."""
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_LOWER_TEXT_SQL = ascii_lower_sql("coalesce(text, '')")
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LINE_KEY_SQL = ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), windows AS (
    SELECT item_id, n,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items
    WHERE n > 0
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), occurrences AS (
    SELECT row_no, n, unnest(range(1, len(words) - n + 2)) AS first,
        unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT row_no, item_id, unnest(range(first, first + n)) AS word_no
        FROM occurrences JOIN windows USING (n, phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

REPEATED_LINES_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT *, {_LINE_KEY_SQL} AS key
    FROM (
        SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM docs
    )
), keepers AS (
    SELECT key, max(doc_id) AS keeper
    FROM lines
    WHERE length(key) >= 40
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM (SELECT *, coalesce(doc_id = keeper, true) AS stays FROM lines LEFT JOIN keepers USING (key))
GROUP BY row_no, doc_id
"""
