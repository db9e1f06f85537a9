"""Queries on the CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from healthspark.operators.entries import with_parsed_time
from healthspark.operators.sizing import repartition_if_small
from healthspark.plans.backfill import backfill, missed_days
from healthspark.plans.export_folders import scan_unpacked_exports, unpack_exports
from healthspark.queries.workspace import create_scratch_store
from healthspark.schemas import (
    DAY_KEY,
    EXPORT_FILES,
    FEEDS,
    MACRONUTRIENTS,
    MEALS,
    WORKOUTS,
)
from healthspark.session import create_scratch_folder
from healthspark.sources import exports
from healthspark.sources.inbox import open_inbox
from healthspark.sources.tables import read_daily_tables, read_table


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CSV export, if any, for each subject and source."""
    metadata_df = _files(spark, data_dir).drop("content")
    return exports.newest_exports(metadata_df)


def export_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV export is well formed and has the required headers and valid dates."""
    files_df = exports.csv_exports(_files(spark, data_dir), *FEEDS).drop(
        *exports.EXPORT_AGE
    )
    parsed_df = with_parsed_time(
        exports.export_cells(repartition_if_small(files_df), FEEDS, ["time_text"])
    )
    return exports.file_checks(parsed_df).drop("first_date", "last_date")


def workout_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw cell values of all workout exports from per-subject CSV folders."""
    export_dir = create_scratch_folder(spark, "exports")
    unpack_exports(exports.csv_exports(_files(spark, data_dir), WORKOUTS), export_dir)
    return scan_unpacked_exports(export_dir, WORKOUTS, create_scratch_store(spark))


def export_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily nutrition from all meal exports, using the latest file containing each day."""
    files_df = open_inbox(spark, data_dir).all_exports(MEALS)
    daily_df = backfill(files_df, MEALS, create_scratch_store(spark))
    return daily_df.select(
        *DAY_KEY, "file_id", "versions", *MACRONUTRIENTS, "meal_count"
    )


def missed_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days missed by loading only the latest export, to identify subjects to backfill."""
    return missed_days(
        repartition_if_small(_files(spark, data_dir)),
        read_daily_tables(spark, data_dir),
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_FILES.name)
