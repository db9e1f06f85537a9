"""Helpers for joining results back to documents, handling skew and cleaning up shuffle files."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.operators.skew import KeySalter
from healthspark.session import materialize, settings

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]

MIN_ROWS_PER_SHARD = 100

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Build a join key from the ID and text hash, since IDs may be null or duplicated.

    The key is a struct, so null IDs match in joins. Its type is identical to the type read back
    from a file, so rows partitioned by it can join to stored keys without another shuffle.
    """
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id:bigint,text_hash:bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def enrich_with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, build_columns: ColumnsBuilder
) -> DataFrame:
    """Left-join ``lookup_df`` and add the columns returned by ``build_columns(lookup_row)``.

    ``lookup_df`` must be unique on its ``key`` column. ``lookup_row`` is the matching row as a
    struct, or null if there is no match, so its field names cannot collide with columns of ``df``.

    The lookup grows with the corpus, so it is never broadcast. A hash join avoids sorting the text.
    """
    name = unique_column_name(df, "found")
    lookup_row = F.col(name)
    packed_df = lookup_df.select(F.struct("*").alias(name))
    joined_df = df.join(
        packed_df.hint("shuffle_hash"), key == lookup_row["key"], "left"
    )
    return joined_df.withColumns(dict(build_columns(lookup_row))).drop(name)


def salted_join(df: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left-join a table with one row per key, salting hot keys to avoid skew.

    ``df`` is scanned three times and must not have a ``shard`` or ``hot_rows`` column.
    """
    salter = KeySalter(df, [key], target_rows_per_shard(df))
    joined_df = salter.split(df, spread_by).join(
        salter.replicate(table), [key, "shard"], "left"
    )
    return joined_df.drop("shard")


def target_rows_per_shard(df: DataFrame) -> int:
    """Return half the average rows per shuffle partition, but at least ``MIN_ROWS_PER_SHARD``."""
    return max(MIN_ROWS_PER_SHARD, df.count() // (2 * get_shuffle_partitions(df)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
