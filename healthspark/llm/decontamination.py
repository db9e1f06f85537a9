"""Finding and removing benchmark passages in training documents, with DataFrame functions alone.

The benchmark's word windows are broadcast as a hash set. Each document's windows probe it where
the document is read, and a hit counts only if the words themselves are equal. Only hits are
shuffled. A benchmark too large for one broadcast is taken in parts, one scan of the corpus each.

Words are runs of ASCII letters, digits and all non-ASCII characters, with A to Z lower-cased. An
item shorter than the window is one window of its own length; an item without words has none.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.expressions import (
    ascii_lower,
    count_matches,
    text_or_empty,
    drop_positions,
)
from healthspark.llm.joins import (
    enrich_with_lookup,
    document_key,
    staged,
    unique_column_name,
)
from healthspark.operators.rows import prevent_filter_pushdown, union_all

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Listed one by one: Java looks single characters up in a table, but tries each range in turn.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For each contaminated document: ``key``, ``hit_words`` (positions from 0) and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Ids are listed once each, as sorted strings. An
    item with a null id causes hits but is not listed. A null text has no words. Documents with
    null or repeated ids are judged like any other. Pass the result to the functions below.
    Texts of any length are read whole, an empty table on either side gives no hits, and other
    columns are ignored.
    """
    if window_words < 1:
        raise InvalidArgumentError("a window needs at least one word")
    windows = staged(_build_benchmark_ngrams(benchmark, window_words))
    row_bytes = 96 + F.octet_length("phrase") + 32 * F.size("item_ids")
    n_parts = math.ceil(
        (windows.agg(F.sum(row_bytes)).first()[0] or 1) / max_broadcast_bytes
    )
    parts = (
        windows.filter(F.pmod("phrase_hash", F.lit(n_parts)) == n)
        for n in range(n_parts)
    )
    hits = union_all(staged(_find_ngram_matches(docs, part)) for part in parts)

    def merged(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    covered = F.sequence("position", F.col("position") + F.col("length") - 1)
    return staged(
        hits.groupBy("key").agg(
            merged(covered).alias("hit_words"),
            merged(F.col("item_ids")).alias("item_ids"),
        )
    )


def mark_contamination(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to every document."""

    def columns(found: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(F.array_size(found["hit_words"]), F.lit(0)).cast(
                "long"
            ),
            "item_ids": F.coalesce(found["item_ids"], F.array().cast("array<string>")),
            "contaminated": found.isNotNull(),
        }

    # Counted and keyed ahead of the join, so that a report without texts shuffles none.
    key = unique_column_name(docs, "key")
    n_words = count_matches(F.col("text"), _WORD_PATTERN)
    counted = docs.withColumns({key: document_key(), "n_words": n_words})
    return enrich_with_lookup(counted, F.col(key), hits, columns).drop(key)


def remove_contaminated_documents(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """The documents without a hit, unchanged."""
    key = unique_column_name(docs, "key")
    return docs.join(
        hits.select(F.col("key").alias(key)), document_key() == F.col(key), "anti"
    )


def remove_contaminated_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Cut every hit word, with the separators that follow it, out of ``text``."""

    def columns(found: Column) -> dict[str, Column]:
        lead = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
        pieces = F.regexp_extract_all(
            "text", F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
        )
        cut = F.concat(
            lead, F.array_join(drop_positions(pieces, found["hit_words"]), "")
        )
        return {"text": F.when(found.isNull(), F.col("text")).otherwise(cut)}

    return enrich_with_lookup(docs, document_key(), hits, columns)


def _tokenize_words(rows: DataFrame, label: Column) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(text_or_empty()), F.lit(_WORD_PATTERN), 0)
    return prevent_filter_pushdown(rows.select(label, words.alias("words")), "words")


def _ngram_text() -> Column:
    return F.array_join(F.slice("words", F.col("position") + 1, F.col("length")), " ")


def _build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows, each with the items that hold it."""
    return (
        _tokenize_words(benchmark, F.col("item_id").cast("string").alias("item_id"))
        .withColumn("length", F.least(F.size("words"), F.lit(window_words)))
        .filter(F.col("length") > 0)
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))),
        )
        .groupBy(_ngram_text().alias("phrase"), "length")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("phrase_hash", F.xxhash64(F.split("phrase", " ")))
    )


def _find_ngram_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each occurrence of a window. Its first word tells which window lengths are worth hashing."""
    first_word = F.xxhash64(F.substring_index("phrase", " ", 1))
    openings = windows.select(first_word.alias("word_hash"), "length").distinct()
    window_hash = F.xxhash64(F.slice("words", F.col("position") + 1, F.col("length")))
    # Not a plain equality, which would become a join key and be computed for every window.
    same_words = F.nullif(_ngram_text(), F.col("phrase")).isNull()
    return (
        _tokenize_words(docs, document_key().alias("key"))
        .select("key", "words", F.posexplode("words").alias("position", "word"))
        .join(F.broadcast(openings), F.xxhash64("word") == F.col("word_hash"))
        .filter(F.col("position") + F.col("length") <= F.size("words"))
        .join(F.broadcast(windows.drop("length")), window_hash == F.col("phrase_hash"))
        .filter(same_words)
        .select("key", "position", "length", "item_ids")
    )
