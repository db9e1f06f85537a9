"""Partitioning and join tuning based on input size. None of these helpers affects results.

Sizes are Spark's estimates, derived from file sizes. An unknown size is treated as large.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.functions.numbers import null_to_zero
from healthspark.session import settings

SMALL_BYTES_PER_CORE = 16 << 20
MAX_BROADCAST_BYTES = 8 << 20
# Bloom filter size in 64-bit words (32 MB). The false positive rate is 1 in 30 at 32 million keys.
BLOOM_FILTER_WORDS = 1 << 22
PAIRS_PER_TASK = 2_000_000
JOINED_BYTES_PER_TASK = 128 << 20
# Wide numeric rows expand to about 45 times their stored size during grouping and sorting.
STORED_BYTES_PER_TASK = 4 << 20
_UNKNOWN_BYTES = (1 << 63) - 1


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is so small that its scan would leave cores idle.

    Text compresses so well that a single file split can take minutes to parse. A table that is
    large enough to use every core is not shuffled.
    """
    return df.repartition(_get_default_parallelism(df)) if _is_small_input(df) else df


def choose_partition_count(df: DataFrame) -> int:
    """Return the default parallelism for a small input, otherwise the shuffle partition count."""
    return (
        _get_default_parallelism(df)
        if _is_small_input(df)
        else _get_shuffle_partitions(df)
    )


def estimate_tasks_for_tables(df: DataFrame) -> int:
    """Estimate the tasks needed to group and sort the tables ``df`` reads, at a fixed size each.

    This measures the plan's leaf relations rather than its output, because Spark estimates a
    join's size as the product of its inputs. If a table's size is unknown, it falls back to the
    session's shuffle partition count.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    if total_bytes >= _UNKNOWN_BYTES:
        return _get_shuffle_partitions(df)
    return ceil(total_bytes / STORED_BYTES_PER_TASK)


def estimate_tasks_for_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    right_row_bytes: Column | int = 0,
    left_row_bytes: int = 0,
) -> int:
    """Estimate the tasks needed for the output of a join on ``key``.

    Input sizes do not predict join output, so this runs a job that aggregates both sides per key
    and multiplies the totals, without executing the join. Each left row counts ``left_row_bytes``
    once, plus ``right_row_bytes`` for every matching right row. The estimate targets a fixed
    number of both row pairs and bytes per task.
    """
    left_keys = left_df.select(
        *key, F.lit(True).alias("_left"), F.lit(0).alias("_bytes")
    )
    both_sides = left_keys.union(
        right_df.select(*key, F.lit(False), F.lit(right_row_bytes))
    )
    left_count = F.count_if("_left").cast("double")
    key_stats = both_sides.groupBy(*key).agg(
        (left_count * F.count_if(~F.col("_left"))).alias("_pairs"),
        (left_count * (F.sum("_bytes") + left_row_bytes)).alias("_bytes"),
    )
    pair_count, total_bytes = key_stats.agg(F.sum("_pairs"), F.sum("_bytes")).first()
    return ceil(
        max(
            (pair_count or 0) / PAIRS_PER_TASK,
            (total_bytes or 0) / JOINED_BYTES_PER_TASK,
        )
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size as 8 bytes per column plus the bytes of its strings."""
    string_columns = (name for name, dtype in df.dtypes if dtype == "string")
    fixed_bytes = F.lit(8 * len(df.columns)).cast("bigint")
    return sum(
        (null_to_zero(F.octet_length(name)) for name in string_columns), fixed_bytes
    )


def repartition_if_large(df: DataFrame, key: Sequence[str], tasks: int) -> DataFrame:
    """Ensure that a downstream step that shuffles on ``key`` gets at least ``tasks`` partitions.

    Spark never exceeds the session's shuffle partition count, and it coalesces partitions by
    compressed size, down to one per core. An explicit partition count bypasses both behaviours.
    """
    shuffle_partitions = _get_shuffle_partitions(df)
    if tasks <= min(_get_default_parallelism(df), shuffle_partitions):
        return df
    return df.repartition(max(tasks, shuffle_partitions), *key)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the bytes read per scan task for jobs that run inside the ``with`` block.

    Before a shuffle into many partitions, a task sorts everything it has scanned, and Spark's
    default 128 MB of Parquet can expand to gigabytes of rows. Other threads that change
    ``settings`` wait until the block exits.
    """
    return settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(STORED_BYTES_PER_TASK)}
    )


def prefilter_if_broadcastable(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows with no match in ``keys_df`` before a join, if ``keys_df`` can be broadcast."""
    if _estimate_size_bytes(keys_df) > MAX_BROADCAST_BYTES:
        return df
    return df.join(F.broadcast(keys_df.select(*key)), list(key), "left_semi")


def semi_join_with_prefilter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi join large rows with ``keys_df``, prefiltering to avoid shuffling unmatched rows.

    If ``keys_df`` is too large to broadcast, a fixed-size Bloom filter of its keys is broadcast
    and applied before the join.
    """
    if _estimate_size_bytes(keys_df) <= MAX_BROADCAST_BYTES:
        return prefilter_if_broadcastable(df, keys_df, key)
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS))
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") for shift in (40, 46, 52, 58)
    )
    masks = (F.call_function("shiftleft", one, position) for position in bit_positions)
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), might_match, "left_semi").join(
        keys_df, list(key), "semi"
    )


def _is_small_input(df: DataFrame) -> bool:
    return (
        _estimate_size_bytes(df) < _get_default_parallelism(df) * SMALL_BYTES_PER_CORE
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
