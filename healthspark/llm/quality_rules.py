"""Remove per-host boilerplate lines and reject documents with too little content left.

Lines are compared by a 64-bit hash of their host and their normalized text: whitespace removed,
lowercased and every number replaced with 0. Only hashes are shuffled for counting. Exact duplicates
count as one document, since a page is not boilerplate just because it is stored many times;
deduplication keeps one copy.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.llm.expressions import split_text_lines, drop_positions
from healthspark.llm.joins import (
    enrich_with_lookup,
    salted_join,
    staged,
    unique_column_name,
)
from healthspark.llm.text_measures import TEXT_METRICS, compute_text_metrics
from healthspark.operators.rows import prevent_filter_pushdown


class QualityThresholds(NamedTuple):
    """Thresholds for removing lines and rejecting documents.

    A line is removed if it appears in more than ``line_documents`` of a host's documents and in
    more than ``line_share`` of them. A document is depleted if less than ``kept_percent`` of its
    word characters remain. The base rules require at least ``words`` words, of which at most
    ``repeat_percent`` are repeated.
    """

    line_documents: int = 5
    line_share: float = 0.01
    kept_percent: int = 30
    words: int = 50
    repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove frequent lines from ``text`` and add each document's metrics and quality flags.

    Adds the ``TEXT_METRICS`` of the input text, ``n_removed_lines``, ``n_removed_chars``,
    ``base_failed``, ``depleted`` and ``kept``, which is true if both of those flags are false.

    A null or empty text has no words and fails the base rules. A null host is treated like any
    other host. The flags depend only on host and text, so ids may be null or duplicated.
    Texts are never truncated, and an empty input returns an empty result. Other columns pass
    through unless an output column of the same name replaces them.
    """
    key_col = unique_column_name(docs, "key")
    metrics_col = unique_column_name(docs, "measured")
    # Compute the metrics and key before the join, so queries that omit the text don't shuffle it.
    metrics_df = docs.withColumns(
        {key_col: _key(host), metrics_col: compute_text_metrics(F.col("text"))}
    )
    metrics_df = prevent_filter_pushdown(metrics_df, metrics_col)
    metrics_df = metrics_df.withColumns(
        {name: F.col(metrics_col)[name] for name in TEXT_METRICS}
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        removed_chars = F.coalesce(match["n_chars"], F.lit(0))
        repetitive = 100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
        base_failed = (n_words < limits.words) | repetitive
        depleted = 100 * (word_chars - removed_chars) < limits.kept_percent * word_chars
        cleaned_text = F.array_join(
            drop_positions(split_text_lines(), match["line_nos"]), "\n"
        )
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(cleaned_text),
            "n_removed_lines": F.coalesce(
                F.array_size(match["line_nos"]), F.lit(0)
            ).cast("long"),
            "n_removed_chars": removed_chars,
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    frequent_lines_df = find_frequent_lines(docs, host, limits)
    return enrich_with_lookup(
        metrics_df, F.col(key_col), frequent_lines_df, build_output_columns
    ).drop(key_col, metrics_col)


def find_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``key``, ``line_nos`` and ``n_chars`` for each row that has lines to remove."""
    lines_df = staged(_hash_lines(docs, host))
    distinct_doc_count = F.count_distinct("text_hash")
    host_counts_df = lines_df.groupBy("host_hash").agg(
        distinct_doc_count.alias("host_documents")
    )
    candidates_df = staged(
        lines_df.groupBy("host_hash", "line_hash")
        .agg(distinct_doc_count.alias("n_documents"))
        .filter(F.col("n_documents") > limits.line_documents)
    )
    frequent_hashes_df = staged(
        salted_join(candidates_df, host_counts_df, "host_hash", spread_by="line_hash")
        .filter(F.col("n_documents") > limits.line_share * F.col("host_documents"))
        .select("line_hash", F.lit(True).alias("is_frequent"))
    )
    return staged(
        salted_join(lines_df, frequent_hashes_df, "line_hash", spread_by="row_hash")
        .filter("is_frequent")
        .select(
            F.struct("host_hash", "text_hash", "row_hash").alias("key"),
            "line_no",
            "n_chars",
        )
        .distinct()
        .groupBy("key")
        .agg(
            F.collect_list("line_no").alias("line_nos"),
            F.sum("n_chars").alias("n_chars"),
        )
    )


def _key(host: str) -> Column:
    """Build the join key. Host and text determine the result; the id salts duplicate texts."""
    return F.struct(
        F.xxhash64(host).alias("host_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.hash("doc_id").alias("row_hash"),
    )


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    stripped_text = F.regexp_replace(
        F.replace("text", F.lit(" ")), r"[\x09\x0B-\x0D]", ""
    )
    normalized_line = F.regexp_replace(F.lower("line"), "[0-9]+", "0")
    return (
        docs.select(_key(host).alias("key"), "text")
        .select(
            "key.*", F.posexplode(F.split(stripped_text, "\n")).alias("line_no", "line")
        )
        .filter(F.col("line") != "")
        .withColumn("line_hash", F.xxhash64("host_hash", normalized_line))
        .withColumn("n_chars", F.length("line"))
        .drop("line")
    )
