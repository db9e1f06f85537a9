"""Queries that replay stored entries or files through a streaming job and return its output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.operators.lab_extract import RESULT_COLUMNS
from healthspark.operators.sizing import choose_partition_count
from healthspark.operators.timeline import ACTIVITY_VALUE_COLUMNS
from healthspark.queries.workspace import create_seeded_store
from healthspark.schemas import ACTIVITY_DAILY, DAY_KEY, LAB_RESULTS, WORKOUTS, Table
from healthspark.session import create_scratch_folder
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DataFolder
from healthspark.streaming import feeds
from healthspark.streaming.files import build_export_stream_job, build_report_stream_job
from healthspark.streaming.jobs import StreamJob, replay


def stream_export_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all workout exports and return the activity table with each day's source file ID."""
    store = _replay_into_store(
        spark, data_dir, build_export_stream_job(WORKOUTS), ACTIVITY_DAILY
    )
    return store.read(ACTIVITY_DAILY.name).select(
        *DAY_KEY, *ACTIVITY_VALUE_COLUMNS, "file_id"
    )


def stream_lab_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the inserted lab results with their source report paths."""
    labs_df = _replay_into_store(
        spark, data_dir, build_report_stream_job(), LAB_RESULTS
    ).read(LAB_RESULTS.name)
    return labs_df.filter(F.col("path").isNotNull()).select(
        "subject_id", *RESULT_COLUMNS, "path"
    )


def stream_daily_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily nutrition totals and calorie warnings, updated as meals arrive."""
    return _build_live_table(spark, data_dir, feeds.LIVE_NUTRITION)


def stream_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity totals from the workout stream, deduplicating redelivered entries."""
    return _build_live_table(spark, data_dir, feeds.LIVE_ACTIVITY)


def stream_latest_weigh_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's latest weigh-in and its outlier warning, regardless of arrival order."""
    return _build_live_table(spark, data_dir, feeds.LIVE_WEIGH_INS)


def stream_net_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily energy balance, updated from the meal and workout streams."""
    return _build_live_table(spark, data_dir, feeds.LIVE_ENERGY)


def stream_weight_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's current weight and latest change, corrected for late-arriving data."""
    return _build_live_table(spark, data_dir, feeds.LIVE_WEIGHT).drop("newest_days")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid-date and late rows per feed and arrival date."""
    return _build_live_table(spark, data_dir, feeds.FEED_QUALITY)


def _build_live_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _replay_into_store(spark, data_dir, feeds.FEED_STREAMS[name]).read(name)


def _replay_into_store(
    spark: SparkSession, data_dir: str, job: StreamJob, *stored: Table
) -> TableStore:
    store = create_seeded_store(spark, data_dir, *stored)
    source = DataFolder(spark, data_dir)
    num_partitions = max(
        choose_partition_count(source.read(table.name)) for table in job.inputs
    )
    replay(
        replace(job, partitions=num_partitions),
        source,
        create_scratch_folder(spark, "landing"),
        store,
    )
    return store
