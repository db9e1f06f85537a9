"""Interfaces and helpers for accessing tables by name."""

from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from healthspark.schemas import DAILY_TABLES, TABLES


class TableSource(Protocol):
    """A readable source of tables: a data folder, a table store or a SQL database."""

    def read(self, name: str) -> DataFrame: ...


class LoadTarget(TableSource, Protocol):
    """The destination of a refresh: a table store or a SQL database.

    Batch writes are atomic, and a batch with a ``label`` is applied at most once.
    """

    def exists(self, name: str) -> bool: ...

    def read_unmerged(self, name: str) -> DataFrame: ...

    def create(self, name: str, schema: StructType, key: Sequence[str]) -> None: ...

    def drop(self, name: str) -> None: ...

    def add_columns(self, name: str, schema: StructType) -> list[str]: ...

    def has_batch(self, name: str, label: str) -> bool: ...

    def highest_id(self, name: str) -> int | None: ...

    def upsert(self, name: str, df: DataFrame, label: str | None = None) -> None: ...

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None: ...


class DataFolder:
    """A read-only folder of ``<table>.parquet`` files or subfolders, read with declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(TABLES[name].schema)
        return reader.parquet(f"{self.location}/{name}.parquet")


class DailyTables(NamedTuple):
    """The three tables that hold one row per subject and date."""

    nutrition: DataFrame
    activity: DataFrame
    body: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> "DailyTables":
        return cls(*(source.read(table.name) for table in DAILY_TABLES))

    def by_name(self) -> dict[str, DataFrame]:
        return {table.name: df for table, df in zip(DAILY_TABLES, self)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data folder."""
    return DataFolder(spark, data_dir).read(name)


def read_daily_tables(spark: SparkSession, data_dir: str) -> DailyTables:
    """Read the three daily tables from a data folder."""
    return DailyTables.read(DataFolder(spark, data_dir))
