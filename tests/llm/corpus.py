"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

_SYLLABLES = "ka lo mi ne su ta vi ro ñu é ß Do Re 漢 😀".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate one line of random words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return spark.createDataFrame(_build_documents_table(rows)).coalesce(2)


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables covering nulls, empty and very long texts, ties, and duplicate rows and ids."""
    shared_passage = generate_text(1, 70)
    boilerplate = generate_text(2, 12)
    item_text = generate_text(3, 14)
    rows = [
        *(
            (n, f"{generate_text(100 + n, 60)}\n{boilerplate}", "a")
            for n in range(10, 18)
        ),
        (18, f" \t{boilerplate}\r\n{generate_text(118, 60)}\n{boilerplate}\n", "a"),
        (19, "\n".join([boilerplate] * 7), "a"),
        (-5, shared_passage, "B"),
        (1, shared_passage, "B"),
        (1, shared_passage, "B"),
        (1, f"{generate_text(4, 55)} {shared_passage}", "é"),
        (2**40, f"{shared_passage} {generate_text(5, 3)}", "é"),
        (None, shared_passage, None),
        (None, f"{boilerplate}\n{item_text}", None),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n\x0b\x0c\r", "empty"),
        (5, "One two", "B"),
        (6, "a\x00b\x1cc\xa0d İ ΑΣ é ́x <|endoftext|> it's", "B"),
        (7, "x" * 150_000, "long"),
        (8, "x" * 70 + "\n" * 200 + boilerplate, "long"),
        (
            9,
            f"{generate_text(6, 20_000)}\n{item_text.upper()}, {item_text}! {shared_passage}",
            "long",
        ),
        (20, "la " * 400, "B"),
        (
            21,
            "😀 jo.doe@example.org, +1 (555) 010-0199 or 4111 1111 1111 1111 at 10.0.0.1",
            "B",
        ),
        (
            22,
            "1" * 50_000 + " a@b.c_d@e.f 1.2.3.256 01.2.3.0004.5 " + "9.9.9.9; " * 300,
            "B",
        ),
    ]
    items = [
        (9, item_text),
        (10, f"{item_text} more"),
        (10, item_text),
        (11, "one, TWO"),
        (12, "?!"),
        (13, None),
    ]
    page = (
        1,
        "https://example.org",
        "<nav><a href=/>Go</a></nav><article><p>A &amp; b</article>",
    )
    pages = [page, page, (2, None, None), (None, "", "")]
    return {
        "documents": _build_documents_table(rows),
        "benchmark": _build_arrow_table([*items, (None, "la la")], BENCHMARK_SCHEMA),
        "pages": _build_arrow_table(pages, PAGES_SCHEMA),
    }


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def read_texts(folder: str) -> list[tuple]:
    return read_rows(folder, "documents", "doc_id", "text")


def run_corpus_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_rows_equal(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(map(tuple, actual.collect()))
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra {extra!r:.500}, missing {missing!r:.500}"


def _build_documents_table(rows) -> pa.Table:
    padded_rows = ((*row, "web")[:3] for row in rows)
    full_rows = [
        (doc_id, text, None, source, len(text or ""))
        for doc_id, text, source in padded_rows
    ]
    return _build_arrow_table(full_rows, DOCUMENTS_SCHEMA)


def _build_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
