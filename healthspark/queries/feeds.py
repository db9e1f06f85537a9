"""Queries on the raw meal, workout and weigh-in entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.functions.health import BODY_BOUNDS
from healthspark.functions.timestamps import day_text
from healthspark.operators import daily, quality
from healthspark.operators.entries import (
    clean_entries,
    drop_invalid_dates,
    with_parsed_time,
)
from healthspark.operators.merge import count_upsert_changes
from healthspark.operators.rows import union_with_label
from healthspark.operators.summaries import HEADLINE_METRICS, build_mean_aggregates
from healthspark.operators.timeline import (
    ACTIVITY_VALUE_COLUMNS,
    build_energy_timeline,
    filter_recent_days,
)
from healthspark.plans import feed_batches
from healthspark.queries.workspace import (
    RUN_TIME,
    create_scratch_store,
    create_seeded_store,
)
from healthspark.schemas import (
    BODY_COMPOSITION,
    DAY_KEY,
    FEEDS,
    MEALS,
    MEASUREMENTS,
    WEIGH_INS,
    WORKOUT_METRICS,
    WORKOUTS,
    Feed,
)
from healthspark.session import create_scratch_folder
from healthspark.sources.tables import read_daily_tables, read_table


def last_week_from_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average intake, calories burned, net calories and weight over each subject's last 7 days."""
    meals_df, workouts_df, weigh_ins_df = (
        _read_clean_entries(spark, data_dir, feed) for feed in FEEDS
    )
    timeline_df = build_energy_timeline(
        daily.nutrition_days(meals_df, nutrients=["calories"], integer_type="bigint"),
        daily.aggregate_daily_activity(workouts_df, integer_type="bigint"),
        daily.get_latest_daily_weigh_ins(weigh_ins_df, measurements=["weight_lb"]),
    )
    lookback_days = 7
    return (
        filter_recent_days(timeline_df, lookback_days)
        .groupBy("subject_id")
        .agg(
            F.date_sub(F.max("date"), lookback_days).alias("window_start"),
            F.max("date").alias("window_end"),
            F.count("*").alias("day_count"),
            *build_mean_aggregates(HEADLINE_METRICS),
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's ``time_text`` into a timestamp, date and date string (null if invalid)."""
    return union_with_label(_read_parsed_feeds(spark, data_dir), "source").select(
        "source",
        "entry_id",
        "subject_id",
        "parsed_at",
        "date",
        day_text(F.col("date")).alias("day_text"),
    )


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each subject's feeds: row, duplicate and invalid date counts; date/weight ranges."""
    weight_ranges_df = quality.compute_weight_ranges(
        _read_clean_entries(spark, data_dir, WEIGH_INS)
    )
    return quality.profile_feeds(_read_parsed_feeds(spark, data_dir)).join(
        weight_ranges_df.withColumn("source", F.lit(WEIGH_INS.source)),
        ["source", "subject_id"],
        "left",
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subject's entries by meal name and by activity type, most frequent first."""
    label_columns = {MEALS.source: "meal", WORKOUTS.source: "activity_type"}
    parsed_feeds = _read_parsed_feeds(spark, data_dir)
    entries_by_source = {
        source: drop_invalid_dates(parsed_feeds[source]).select(
            "subject_id", F.col(column).alias("label")
        )
        for source, column in label_columns.items()
    }
    return quality.count_labels(
        union_with_label(entries_by_source, "source"), by=["source", "subject_id"]
    )


def daily_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 nutrient totals and the meal count per subject and day."""
    return daily.nutrition_days(_read_clean_entries(spark, data_dir, MEALS))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calories burned, distance, steps and the workout count per subject and day."""
    return daily.aggregate_daily_activity(
        _read_clean_entries(spark, data_dir, WORKOUTS)
    )


def activity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workout totals per subject, day and activity type."""
    return daily.aggregate_daily_activity_by_type(
        _read_clean_entries(spark, data_dir, WORKOUTS)
    )


def latest_weigh_in_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weigh-in record per subject and day, by measurement time."""
    latest_df = daily.get_latest_daily_weigh_ins(
        _read_clean_entries(spark, data_dir, WEIGH_INS)
    )
    return latest_df.select(
        *DAY_KEY, "entry_id", F.col("parsed_at").alias("measured_at"), *MEASUREMENTS
    )


def body_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible weights and body fat percentages in the incoming weigh-ins."""
    weigh_ins_df = _read_clean_entries(spark, data_dir, WEIGH_INS)
    return quality.find_body_outliers(
        daily.get_latest_daily_weigh_ins(weigh_ins_df, measurements=list(BODY_BOUNDS))
    )


def kilogram_weigh_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming weigh-ins that would load as pounds but were likely measured in kilograms."""
    weigh_ins_df = _read_clean_entries(spark, data_dir, WEIGH_INS)
    return quality.find_kilogram_weigh_ins(
        daily.get_latest_daily_weigh_ins(weigh_ins_df, measurements=["weight_lb"])
    )


def daily_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days a feed load would insert, update or leave unchanged, per table and subject."""
    parsed_feeds = _read_parsed_feeds(spark, data_dir)
    batches = {
        feed.target.name: drop_invalid_dates(parsed_feeds[feed.source])
        for feed in FEEDS
    }
    return count_upsert_changes(
        union_with_label(read_daily_tables(spark, data_dir).by_name(), "table_name"),
        union_with_label(batches, "table_name"),
        by=["table_name", "subject_id"],
    )


def stage_workout_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast workout entries, stage them as Parquet, and return the staged data."""
    entries_df = read_table(spark, data_dir, WORKOUTS.entries.name)
    staged = feed_batches.stage_entries(
        entries_df, WORKOUTS, create_scratch_folder(spark, "staging")
    )
    started_at = F.col("parsed_at").alias("started_at")
    return spark.read.parquet(staged.location).select(
        "entry_id",
        "subject_id",
        started_at,
        "activity_type",
        *WORKOUT_METRICS,
        "duration",
    )


def body_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each measurement overwritten by the weigh-in upsert."""
    store = create_seeded_store(spark, data_dir, BODY_COMPOSITION)
    entries_df = read_table(spark, data_dir, WEIGH_INS.entries.name)
    return feed_batches.upsert_weigh_ins(store, entries_df, RUN_TIME)


def timeline_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the workout feed into a stored timeline and label each day added, updated or kept."""
    store = create_scratch_store(spark)
    feed_batches.write_timeline(store, read_daily_tables(spark, data_dir))
    entries_df = read_table(spark, data_dir, WORKOUTS.entries.name)
    changes_df = feed_batches.merge_workouts_into_timeline(store, entries_df)
    return (
        store.read(feed_batches.TIMELINE_TABLE)
        .select(
            *DAY_KEY,
            "calories_intake",
            *ACTIVITY_VALUE_COLUMNS,
            "weight_lb",
            "net_calories",
        )
        .join(changes_df.select(*DAY_KEY, "change"), list(DAY_KEY), "left")
        .fillna("kept", "change")
    )


def _read_clean_entries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return clean_entries(read_table(spark, data_dir, feed.entries.name), feed)


def _read_parsed_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed.source: with_parsed_time(read_table(spark, data_dir, feed.entries.name))
        for feed in FEEDS
    }
