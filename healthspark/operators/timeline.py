"""Daily timeline of nutrition, activity and body composition, one row per subject and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.health import fat_mass, net_calories
from healthspark.operators.merge import filter_to_batch_keys
from healthspark.operators.rows import union_all
from healthspark.operators.sizing import repartition_if_large, estimate_tasks_for_tables
from healthspark.schemas import (
    DAY_KEY,
    MEASUREMENTS,
    NUTRIENTS,
    SUBJECT_KEY,
    WORKOUT_METRICS,
)
from healthspark.sources.tables import DailyTables

# Stored column name -> timeline column name, for the nutrients that come first in the schema.
_PRIMARY_NUTRIENT_ALIASES = {
    "calories": "calories_intake",
    "protein_g": "protein",
    "fat_g": "fat",
    "carbohydrates_g": "carbs",
    "fiber": "fiber",
    "sugar": "sugar",
}
NUTRITION_VALUE_COLUMNS = (
    *_PRIMARY_NUTRIENT_ALIASES.values(),
    *(name for name in NUTRIENTS if name not in _PRIMARY_NUTRIENT_ALIASES),
    "meal_count",
)
ACTIVITY_VALUE_COLUMNS = (*WORKOUT_METRICS, "activity_count")
STORED_VALUE_COLUMNS = (
    *NUTRITION_VALUE_COLUMNS,
    *ACTIVITY_VALUE_COLUMNS,
    *MEASUREMENTS,
)
TIMELINE_VALUE_COLUMNS = (*STORED_VALUE_COLUMNS, "net_calories")


def daily_timeline(daily: DailyTables) -> DataFrame:
    """Return one row per subject and date found in any daily table, with ``net_calories``."""
    unioned_df = union_daily_tables(daily)
    return merge_rows_by_date(unioned_df, tasks=estimate_tasks_for_tables(unioned_df))


def union_daily_tables(daily: DailyTables) -> DataFrame:
    """Union the three daily tables using the timeline's column names."""
    nutrition = daily.nutrition.withColumnsRenamed(_PRIMARY_NUTRIENT_ALIASES)
    return union_all(
        df.drop("created_at") for df in (nutrition, daily.activity, daily.body)
    )


def merge_rows_by_date(
    unioned_df: DataFrame, by: Sequence[str] = SUBJECT_KEY, tasks: int = 1
) -> DataFrame:
    """Merge unioned rows by key and date, assuming at most one non-null value per column.

    This is equivalent to a full outer join of the three tables, but needs only one shuffle and
    lets subject and date filters be pushed down to the scans. The result is partitioned on ``by``,
    so downstream windows, aggregations and joins on those columns need no further shuffle. Each
    task holds all its rows in memory, so scale ``tasks`` with the table size.
    """
    aggregates = (F.expr(f"max({name}) AS {name}") for name in STORED_VALUE_COLUMNS)
    partitioned_df = repartition_if_large(unioned_df.repartition(*by), by, tasks)
    return with_net_calories(partitioned_df.groupBy(*by, "date").agg(*aggregates))


def with_net_calories(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "net_calories", net_calories("calories_intake", "calories_burned")
    )


def with_fat_mass(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "fat_mass_lb", fat_mass(F.col("weight_lb"), F.col("body_fat_pct"))
    )


def filter_recent_days(timeline: DataFrame, lookback_days: int) -> DataFrame:
    """Keep rows within ``lookback_days`` of each subject's latest date, inclusive of both ends."""
    latest_date = F.max("date").over(Window.partitionBy("subject_id"))
    with_age_df = timeline.withColumn("_age", F.datediff(latest_date, "date"))
    return with_age_df.filter(F.col("_age") <= lookback_days).drop("_age")


def build_energy_timeline(
    meals: DataFrame, workouts: DataFrame, weigh_ins: DataFrame
) -> DataFrame:
    """Combine unstored daily rollups into intake, burn, weight and net calories per day."""
    dfs_by_metric = {
        "calories_intake": meals.withColumnRenamed("calories", "calories_intake"),
        "calories_burned": workouts,
        "weight_lb": weigh_ins,
    }
    unioned_df = union_all(
        df.select(*DAY_KEY, name) for name, df in dfs_by_metric.items()
    )
    aggregates = (F.max(name).alias(name) for name in dfs_by_metric)
    return with_net_calories(
        unioned_df.repartition("subject_id").groupBy(*DAY_KEY).agg(*aggregates)
    )


def compute_activity_changes(timeline: DataFrame, activity: DataFrame) -> DataFrame:
    """Return the timeline rows that result from upserting a batch of daily activity.

    ``change`` is either ``added`` or ``updated``. Rows outside the batch are not returned.
    """
    affected_df = filter_to_batch_keys(timeline, activity, DAY_KEY)
    existing_df = affected_df.drop(*ACTIVITY_VALUE_COLUMNS).withColumn(
        "change", F.lit("updated")
    )
    changed_df = activity.select(*DAY_KEY, *ACTIVITY_VALUE_COLUMNS).join(
        existing_df, list(DAY_KEY), "left"
    )
    return (
        with_net_calories(changed_df)
        .fillna("added", "change")
        .select(*timeline.columns, "change")
    )
