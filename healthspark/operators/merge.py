"""Upsert a batch into a table and report the resulting changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.timestamps import timestamp_ntz_literal
from healthspark.schemas import DAY_KEY, SUBJECT_KEY

MAX_FILTER_SUBJECTS = 500


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with matching rows fully replaced by batch rows and new rows inserted.

    The batch must have one row per key.
    """
    columns = target.columns
    return (
        target.join(batch, list(key), "left_anti")
        .select(columns)
        .union(batch.select(columns))
    )


def filter_to_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch.

    Spark cannot broadcast the preserved side of an outer or anti join, so joining a small batch to
    a table would shuffle the table. Filtering with a semi join first lets Spark broadcast the
    batch's keys when they are small enough.
    """
    return target.join(batch.select(*key), list(key), "left_semi")


def prune_to_batch_subjects(
    target: DataFrame, batch: DataFrame, min_subject_count: int = 0
) -> DataFrame:
    """Return a subset of the target that includes every row for the batch's subjects.

    A batch with few subjects becomes a pushed-down filter, so the scan skips the rest of the
    sorted files. Otherwise the whole table is returned. The batch is not read if
    ``min_subject_count``, a known lower bound on its subject count, already exceeds the limit.
    """
    if min_subject_count > MAX_FILTER_SUBJECTS:
        return target
    subjects = batch.select("subject_id").distinct().take(MAX_FILTER_SUBJECTS + 1)
    if len(subjects) > MAX_FILTER_SUBJECTS:
        return target
    ids = ", ".join(
        f"{row.subject_id}L" for row in subjects if row.subject_id is not None
    )
    return target.filter(f"subject_id IN ({ids or 'NULL'})")


def with_created_at(batch: DataFrame, run_time: datetime) -> DataFrame:
    """Return the batch with ``created_at`` set to ``run_time``."""
    return batch.withColumn("created_at", timestamp_ntz_literal(run_time))


def count_upsert_changes(
    target: DataFrame, batch: DataFrame, by: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Count the days that a batch inserts, updates and leaves untouched, grouped by ``by``.

    Only key columns are read, and either input may contain duplicate days.
    """
    day_key = [*by, "date"]
    tagged_keys = target.select(*day_key, F.lit(False).alias("is_new")).union(
        batch.select(*day_key, F.lit(True))
    )
    days = tagged_keys.groupBy(*day_key).agg(
        F.bool_or("is_new").alias("in_batch"),
        F.bool_or(~F.col("is_new")).alias("in_table"),
    )
    in_batch = F.col("in_batch")
    in_table = F.col("in_table")
    return days.groupBy(*by).agg(
        F.count_if(in_batch).alias("batch_days"),
        F.count_if(~in_table).alias("inserted"),
        F.count_if(in_batch & in_table).alias("updated"),
        F.count_if(~in_batch).alias("untouched"),
    )


def with_change_type(
    after: DataFrame, before: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``change`` to the upserted table, marking each row as inserted, updated or kept."""
    change_type = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.col("in_batch"), "updated")
        .otherwise("kept")
    )
    return (
        after.join(
            before.select(*key, F.lit(True).alias("was_stored")), list(key), "left"
        )
        .join(batch.select(*key, F.lit(True).alias("in_batch")), list(key), "left")
        .select(*after.columns, change_type.alias("change"))
    )


def get_overwritten_values(
    target: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per existing day and numeric column whose value the batch changes."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*DAY_KEY, F.array(*columns).cast("array<double>").alias(alias))

    return (
        pack_values(target, "old_value")
        .join(pack_values(batch, "new_value"), list(DAY_KEY))
        .withColumn("column_name", F.lit(list(columns)))
        .select(
            *DAY_KEY, F.inline(F.arrays_zip("column_name", "old_value", "new_value"))
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
