"""Table store maintenance: initialization, schema migration, import and inspection."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.operators.rows import union_with_label
from healthspark.schemas import STORED_TABLES, Table
from healthspark.session import run_concurrently
from healthspark.sources.store import TableStore
from healthspark.sources.tables import LoadTarget, TableSource

# Legacy wide table, superseded by the three daily tables.
OBSOLETE_TABLES = ("daily_health_summary",)


def ensure_tables(
    store: LoadTarget, obsolete_tables: Sequence[str] = OBSOLETE_TABLES
) -> list[str]:
    """Drop obsolete tables, create missing ones, and return the names of the created tables."""
    for name in obsolete_tables:
        store.drop(name)
    missing_tables = [table for table in STORED_TABLES if not store.exists(table.name)]
    for table in missing_tables:
        store.create(table.name, table.schema, table.key)
    return [table.name for table in missing_tables]


def migrate_tables(
    store: LoadTarget, tables: Sequence[Table] = STORED_TABLES
) -> list[str]:
    """Add missing schema columns without rewriting data, and return the added column names."""
    return [
        name for table in tables for name in store.add_columns(table.name, table.schema)
    ]


def import_tables(
    source: TableSource, store: TableStore, tables: Sequence[Table]
) -> None:
    """Copy tables into a store, for example when migrating from an existing database."""
    copy_jobs = (
        partial(store.replace, t.name, source.read(t.name), t.key) for t in tables
    )
    run_concurrently(store.spark, copy_jobs)


def describe_store(store: TableStore) -> DataFrame:
    """Return one row per table column, with its position, data type and the table's row count."""

    def describe_table(df: DataFrame) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        row_count_df = df.agg(F.count("*").alias("row_count"))
        return row_count_df.select(F.inline(F.array(*column_structs)), "row_count")

    descriptions = {name: describe_table(store.read(name)) for name in store.names()}
    return union_with_label(descriptions, "table_name")
