"""Remove passages that also occur in an earlier document, using a partial suffix array.

Two suffixes start with the same window if and only if their first ``window`` bytes are equal, so
they are sorted only to that depth (``radix``), and each group of equal prefixes is a duplicated
window. Spark partitions the suffixes into task-sized buckets (``suffix_runs``), collects each
document's duplicate spans and removes them. Bytes are compared, not hashes, so the result is exact.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.llm.expressions import bind_once, exclusive_scan, text_or_empty
from healthspark.llm.joins import enrich_with_lookup, get_shuffle_partitions, staged
from healthspark.llm.radix import MIN_DEPTH
from healthspark.llm.suffix_runs import BLOCKS_SCHEMA, MATCHES_SCHEMA, RunShuffle

WINDOW_BYTES = 50
ANCHOR_BYTES = 12
RUNS_PER_BUCKET = 400_000
# Upper limits on the buckets a task writes to at once and on the tasks in a shuffle.
MAX_FAN_OUT = 8192
MAX_TASKS = 200_000

_SPANS_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Remove all UTF-8 bytes in ``window``-byte substrings also found under a smaller ``doc_id``.

    Adds ``n_bytes`` (the original length), ``removed`` (maximal byte spans, ``end`` exclusive) and
    ``kept`` (the remaining bytes). ``text`` is replaced with those bytes, with U+FFFD wherever a
    removal split a character.

    A null text is treated as empty. Duplicates within one document, or between rows that share an
    id, are kept. Rows with a null id are excluded from matching on both sides.
    Texts are never truncated, and an empty input returns an empty result. Other columns pass
    through unless an output column of the same name replaces them.
    """
    content = text_or_empty().cast("binary")

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_bytes": F.length(content).cast("long"),
            "removed": F.coalesce(match["removed"], F.array().cast(_SPANS_TYPE)),
        }

    with_spans_df = enrich_with_lookup(
        docs,
        _key(),
        find_duplicate_spans(docs, window, runs_per_bucket),
        build_output_columns,
    )
    deduplicated_df = with_spans_df.withColumn(
        "kept",
        bind_once(
            content,
            lambda text_bytes: _bytes_outside_spans(text_bytes, F.col("removed")),
        ),
    )
    return deduplicated_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, runs_per_bucket: int = RUNS_PER_BUCKET
) -> DataFrame:
    """Return ``key`` and the ``removed`` spans of each document that repeats an earlier passage."""
    if window < MIN_DEPTH:
        raise InvalidArgumentError(f"a window has at least {MIN_DEPTH} bytes")
    content = F.col("text").cast("binary").alias("bytes")
    texts_df = docs.filter(
        F.col("doc_id").isNotNull() & (F.length(content) >= window)
    ).select(F.inline(F.array(_key())), F.lit(0).alias("start"), content)
    matches_df = _sort_suffixes(
        texts_df, window, min(ANCHOR_BYTES, window), runs_per_bucket
    )
    pending_df = matches_df.filter(F.col("bytes").isNotNull())
    if not pending_df.isEmpty():
        # Use the whole window as the anchor, so only identical windows can skew a bucket.
        matches_df = matches_df.unionByName(
            _sort_suffixes(pending_df, window, window, runs_per_bucket)
        )
    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (window - 1)).alias("end")
    )
    return staged(
        matches_df.filter(F.col("bytes").isNull())
        .groupBy("doc_id", "text_hash")
        .agg(
            bind_once(F.sort_array(F.collect_set(span)), _merge_spans).alias("removed")
        )
        .select(F.struct("doc_id", "text_hash").alias("key"), "removed")
    )


def _key() -> Column:
    """Build the join key, kept compact because every run carries it.

    The hash only distinguishes texts that share an id.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash")
    )


def _sort_suffixes(
    texts_df: DataFrame, window: int, anchor_bytes: int, runs_per_bucket: int
) -> DataFrame:
    n_windows = texts_df.agg(F.sum(F.length("bytes") - (window - 1))).first()[0] or 0
    n_runs = n_windows / ((window - anchor_bytes + 2) / 2)
    n_buckets = max(
        get_shuffle_partitions(texts_df), math.ceil(n_runs / runs_per_bucket)
    )
    max_runs = 2 * runs_per_bucket if anchor_bytes < window else None
    shuffle = RunShuffle(window, anchor_bytes, n_buckets, max_runs)
    n_tasks = min(n_buckets, MAX_TASKS)

    def repartition_by_bucket(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionById(n_tasks, F.col("bucket") % n_tasks)
        return partitioned_df.sortWithinPartitions("bucket")

    # Blocks depend on row order, so sort first to keep task retries deterministic.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text_hash", "start")
    group_size = 1 if n_buckets <= MAX_FAN_OUT else math.isqrt(n_buckets)
    blocks_df = repartition_by_bucket(
        sorted_df.mapInArrow(
            partial(shuffle.deal, group_size=group_size), BLOCKS_SCHEMA
        )
    )
    if group_size > 1:
        sorted_df = blocks_df.sortWithinPartitions(blocks_df.columns)
        blocks_df = repartition_by_bucket(
            sorted_df.mapInArrow(shuffle.deal_again, BLOCKS_SCHEMA)
        )
    return staged(blocks_df.mapInArrow(shuffle.judge, MATCHES_SCHEMA))


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent."""

    def gap_before(span: Column, prev_max_end: Column) -> Column:
        return F.struct(prev_max_end.alias("start"), span["start"].alias("end"))

    def gaps_to_spans(gaps: Column) -> Column:
        starts = F.array_prepend(gaps["end"], spans[0]["start"])
        ends = F.array_append(gaps["start"], F.array_max(spans["end"]))
        return F.arrays_zip(starts, ends).cast(_SPANS_TYPE)

    prev_max_ends = exclusive_scan(spans["end"], lambda acc, x: F.greatest(acc, x))
    candidate_gaps = F.slice(
        F.zip_with(spans, prev_max_ends, gap_before), 2, F.size(spans)
    )
    return bind_once(
        F.filter(candidate_gaps, lambda gap: gap["end"] > gap["start"]), gaps_to_spans
    )


def _bytes_outside_spans(content: Column, spans: Column) -> Column:
    """Return the bytes of ``content`` not covered by the sorted, disjoint ``spans``."""
    segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.length(content)),
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
