"""Skew-resistant joins and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.numbers import null_to_zero
from healthspark.session import materialize

# Caps the broadcast size. A key beyond this rank has under 1/10,000 of the rows and is not salted.
MAX_HOT_KEYS = 10_000
MAX_SHARDS = 4096


class HotKeys:
    """Identifies the most frequent keys in ``df`` among those with over ``more_than`` rows.

    Keys are stored as hashes, so the broadcast is at most ``MAX_HOT_KEYS`` rows of 16 bytes.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], more_than: int = 0):
        self._hash = F.xxhash64(*key)
        self._sizes = F.broadcast(
            df.groupBy(self._hash.alias("_key_hash"))
            .agg(F.count("*").alias("hot_rows"))
            .filter(F.col("hot_rows") > more_than)
            .orderBy(F.desc("hot_rows"), "_key_hash")
            .limit(MAX_HOT_KEYS)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``hot_rows`` column with the key's row count for hot keys and null otherwise."""
        return df.join(self._sizes, self._hash == F.col("_key_hash"), "left").drop(
            "_key_hash"
        )


class KeySalter:
    """Salts the hot keys of ``df``, splitting each into shards of about ``rows_per_shard`` rows.

    Pass the skewed side of a join through ``split`` and the other through ``replicate``, then join
    on the key and ``shard``. The result is the same as an unsalted join. Other keys have a single
    shard, so only rows that match hot keys are replicated.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], rows_per_shard: int):
        self._hot_keys = HotKeys(df, key, more_than=rows_per_shard)
        required_shards = F.ceil(F.coalesce("hot_rows", F.lit(1)) / rows_per_shard)
        self._count = F.least(required_shards, F.lit(MAX_SHARDS)).cast("int")

    def split(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Deterministically assign each row to one of its key's shards by hashing ``spread_by``."""
        return self._with_shard(df, F.pmod(F.hash(spread_by), self._count))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return self._with_shard(df, F.explode(F.sequence(F.lit(0), self._count - 1)))

    def _with_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        return self._hot_keys.mark(df).withColumn("shard", shard).drop("hot_rows")


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 without sorting a whole group in one task.

    Range partitioning splits a large group into consecutive runs. Each run is numbered separately
    and offset by the row count of the preceding runs. Partition boundaries come from sampling, so
    the partitioned data is materialized to give both steps the same boundaries.
    """
    run_key = [*group_by, "_run"]
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_run", F.spark_partition_id()
        )
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(*group_by).orderBy("_run")
    ) - F.col("count")
    offsets = (
        partitioned_df.groupBy(*run_key)
        .count()
        .select(*run_key, rows_before.alias("_offset"))
    )
    # Each boundary splits at most one group, so there are fewer nonzero offsets than partitions.
    joined_df = partitioned_df.join(
        F.broadcast(offsets.filter(F.col("_offset") > 0)), run_key, "left"
    )
    row_no = null_to_zero("_offset") + F.row_number().over(
        Window.partitionBy(*run_key).orderBy(*order_by)
    )
    return joined_df.select(*df.columns, row_no.cast("int").alias(name))
