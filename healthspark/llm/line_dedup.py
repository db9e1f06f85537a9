"""Deduplicate long lines repeated across many documents, using only DataFrame functions.

Only line hashes are sorted. They are range-partitioned and ordered by descending document ID and
line number, so the first occurrence identifies the document that retains the line. The results are
joined back as one compressed keep bitmap per document with dropped lines.

Line ``n`` (zero-based) is bit ``n % 64`` of word ``n // 64``. A bitmap stores only the words that
are not all ones, so its size scales with the number of dropped lines rather than document length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.llm.expressions import (
    ASCII_WHITESPACE,
    ascii_lower,
    split_text_lines,
    drop_positions,
)
from healthspark.llm.joins import (
    enrich_with_lookup,
    document_key,
    target_rows_per_shard,
    staged,
)
from healthspark.operators.skew import HotKeys

_BITMAP_TYPE = "array<struct<word:int,bits:bigint>>"


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines``, ``n_dropped`` and ``keep_bitmap``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then compared by 128 bits
    of their SHA-256. A normalized line of at least ``min_chars`` code points that appears in at
    least ``min_documents`` documents is removed from all but the document with the largest ID.

    Null or empty text counts as one empty line. Rows sharing a ``doc_id`` count as one document,
    but each is evaluated on its own text. Rows with a null ID are not counted and keep all lines.
    Text is never truncated, and empty input returns an empty DataFrame. Other columns are
    preserved unless overwritten by an output column of the same name.
    """
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``key`` and ``keep_bitmap`` for each document with at least one line to drop."""
    duplicates_df = _find_duplicate_lines(
        staged(_hash_lines(docs, min_chars)), min_documents
    )
    bitmap_words_df = duplicates_df.groupBy(
        "key", F.shiftright("line_no", 6).alias("word")
    ).agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, line_no % 64)"))).alias("bits"))
    bitmap = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return staged(bitmap_words_df.groupBy("key").agg(bitmap.alias("keep_bitmap")))


def apply_keep_bitmaps(docs: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Rewrite ``text`` using the output of ``build_keep_bitmaps``, which may be read from storage."""

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        bitmap = F.coalesce(lookup_row["keep_bitmap"], F.array().cast(_BITMAP_TYPE))
        dropped_positions = F.flatten(F.transform(bitmap, _unset_bit_positions))
        return {
            "text": F.array_join(
                drop_positions(split_text_lines(), dropped_positions), "\n"
            ),
            "n_lines": F.size(split_text_lines()).cast("long"),
            "n_dropped": F.size(dropped_positions).cast("long"),
            "keep_bitmap": bitmap,
        }

    return enrich_with_lookup(docs, document_key(), bitmaps_df, build_columns)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    keyed_df = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias("key"), "text"
    )
    trimmed_lines = F.transform(
        split_text_lines(), lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE))
    )
    digest = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    return (
        keyed_df.select("key", F.posexplode(trimmed_lines).alias("line_no", "line"))
        .filter(F.length("line") >= min_chars)
        .select(digest.alias("line_hash"), "key", "line_no")
    )


def _find_duplicate_lines(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return occurrences of frequent line hashes outside the document with the largest ID.

    Hashes too frequent for one task are salted into shards by document ID. The first rows of those
    shards are then aggregated to one row per hot hash; ``HotKeys`` bounds how many there are.
    """
    rows_per_shard = target_rows_per_shard(lines_df)
    n_shards = F.ceil(F.coalesce("hot_rows", F.lit(1)) / rows_per_shard)
    sort_order = [F.desc("doc_id"), "line_no"]
    shard_window = Window.partitionBy("line_hash", "run").orderBy(*sort_order)
    full_shard_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~F.col("doc_id").eqNullSafe(F.col("previous_id"))
    is_hot_key = F.col("hot_rows").isNotNull()
    is_duplicate = (F.col("n_documents") >= min_documents) & (
        F.col("doc_id") != F.col("keeper")
    )
    candidates_df = staged(
        HotKeys(lines_df, ["line_hash"], more_than=rows_per_shard)
        .mark(lines_df.withColumn("doc_id", F.col("key.doc_id")))
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), n_shards))
        .repartitionByRange("line_hash", "run")
        .withColumns(
            {
                "keeper": F.first("doc_id").over(shard_window),
                "previous_id": F.lag("doc_id").over(shard_window),
            }
        )
        .withColumn("n_documents", F.count_if(is_new_document).over(full_shard_window))
        .filter(is_hot_key | is_duplicate)
    )
    hot_key_stats_df = (
        candidates_df.filter(is_hot_key & F.isnull("previous_id"))
        .groupBy("line_hash")
        .agg(F.max("keeper").alias("keeper"), F.sum("n_documents").alias("n_documents"))
    )
    hot_lines_df = candidates_df.filter(is_hot_key).drop("keeper", "n_documents")
    combined_df = candidates_df.filter(~is_hot_key).unionByName(
        hot_lines_df.join(F.broadcast(hot_key_stats_df), "line_hash")
    )
    return combined_df.filter(is_duplicate).select("key", "line_no")


def _unset_bit_positions(word: Column) -> Column:
    bits = F.sequence(F.lit(0), F.lit(63))
    unset_bits = F.filter(bits, lambda bit: F.getbit(word["bits"], bit) == 0)
    return F.transform(unset_bits, lambda bit: word["word"] * 64 + bit)
