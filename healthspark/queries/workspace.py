"""Shared query helpers: scratch stores, and fixed dates for reproducible results."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from healthspark.plans.maintenance import import_tables
from healthspark.schemas import Table
from healthspark.session import create_scratch_folder
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DataFolder

RUN_TIME = datetime(2026, 3, 1)
# Train/test split: models train on earlier dates and are tested on this date and later.
TEST_SPLIT_DATE = date(2025, 7, 1)


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in scratch space."""
    return TableStore(spark, create_scratch_folder(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> TableStore:
    """Create a scratch store seeded with copies of the given tables."""
    store = create_scratch_store(spark)
    import_tables(DataFolder(spark, data_dir), store, tables)
    return store
