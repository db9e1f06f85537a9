"""Daily rollups of cleaned entries. Each is a single aggregation and also supports streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.numbers import total, whole
from healthspark.operators.rows import last_per_key
from healthspark.schemas import (
    DAY_KEY,
    MEALS,
    MEASUREMENTS,
    NUTRIENTS,
    INTEGER_MEASUREMENTS,
    WORKOUT_METRICS,
    WORKOUTS,
    Feed,
)


def nutrition_days(
    meals: DataFrame,
    by: Sequence[str] = DAY_KEY,
    nutrients: Sequence[str] = NUTRIENTS,
    integer_type: str = "int",
) -> DataFrame:
    """Sum each nutrient and count the non-null meal names. Calories are rounded after summing."""
    sums = {name: total(name) for name in nutrients}
    sums["calories"] = whole(total("calories"), integer_type)
    return meals.groupBy(*by).agg(
        *(value.alias(name) for name, value in sums.items()),
        F.count("meal").cast(integer_type).alias("meal_count"),
    )


def aggregate_daily_activity(
    workouts: DataFrame, by: Sequence[str] = DAY_KEY, integer_type: str = "int"
) -> DataFrame:
    """Sum calories, distance and steps, and count the workouts with a non-null activity type."""
    return workouts.groupBy(*by).agg(
        whole(total("calories_burned"), integer_type).alias("calories_burned"),
        total("distance").alias("distance"),
        whole(total("steps"), integer_type).alias("steps"),
        F.count("activity_type").cast(integer_type).alias("activity_count"),
    )


def aggregate_daily_activity_by_type(workouts: DataFrame) -> DataFrame:
    """Return unrounded sums and the count of non-null durations per day and activity type."""
    return (
        workouts.filter(F.col("activity_type").isNotNull())
        .groupBy(*DAY_KEY, "activity_type")
        .agg(
            *(total(name).alias(name) for name in WORKOUT_METRICS),
            F.count("duration").alias("timed_count"),
        )
    )


def get_latest_daily_weigh_ins(
    weigh_ins: DataFrame,
    by: Sequence[str] = DAY_KEY,
    order_by: Sequence[str] = ("parsed_at", "entry_id"),
    measurements: Sequence[str] = MEASUREMENTS,
) -> DataFrame:
    """Return each day's latest weigh-in by ``order_by``. Nulls are not filled from other rows."""
    columns = dict.fromkeys([*by, *order_by, *measurements])
    latest = last_per_key(weigh_ins.select(*columns), by, order_by)
    return latest.withColumns(
        {
            name: whole(F.col(name))
            for name in measurements
            if name in INTEGER_MEASUREMENTS
        }
    )


def aggregate_daily_exports(
    records: DataFrame, feed: Feed, by: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Aggregate a feed's export records to the schema of its daily table."""
    if feed is MEALS:
        return nutrition_days(records, by)
    if feed is WORKOUTS:
        return aggregate_daily_activity(records, by)
    # Export records have no ID, so the measurement values break ties within the same second.
    return get_latest_daily_weigh_ins(
        records, by, order_by=["parsed_at", *MEASUREMENTS]
    ).drop("parsed_at")
