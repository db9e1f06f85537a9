"""Live tables fed by the meal, workout and weigh-in streams.

Entries can arrive months late and must still be included, so there are no watermarks. The daily
aggregations reuse the batch operators in update mode: Spark keeps one unrounded row of state per
day, and each micro-batch upserts only the days that it changed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.health import BODY_BOUNDS, CALORIE_BOUNDS
from healthspark.functions.numbers import null_to_zero, whole
from healthspark.operators.daily import (
    aggregate_daily_activity,
    get_latest_daily_weigh_ins,
    nutrition_days,
)
from healthspark.operators.entries import clean_entries, with_parsed_time
from healthspark.operators.merge import prune_to_batch_subjects, filter_to_batch_keys
from healthspark.operators.rows import union_all, union_with_label
from healthspark.operators.timeline import with_net_calories
from healthspark.operators.weight import weighed_days
from healthspark.schemas import (
    DAY_KEY,
    FEEDS,
    MACRONUTRIENTS,
    MEALS,
    SUBJECT_KEY,
    WEIGH_INS,
    WORKOUTS,
)
from healthspark.session import cached
from healthspark.sources.store import TableStore
from healthspark.streaming.jobs import Sinks, StreamJob

LIVE_NUTRITION = "live_nutrition"
LIVE_ACTIVITY = "live_activity"
LIVE_WEIGH_INS = "live_weigh_ins"
LIVE_ENERGY = "live_energy"
LIVE_WEIGHT = "live_weight"
FEED_QUALITY = "feed_quality"
QUARANTINE_FOLDER = "_quarantine/invalid_dates"

# An entry is late when it arrives more than this many days after its event date.
ON_TIME_DAYS = 1


def keep_nutrition(store: TableStore, meals: DataFrame) -> Sinks:
    """Maintain daily calorie and macronutrient totals, flagging implausible intake."""
    daily_df = nutrition_days(
        clean_entries(meals, MEALS), DAY_KEY, MACRONUTRIENTS, "bigint"
    )
    flagged_df = daily_df.withColumn(
        "is_anomaly", CALORIE_BOUNDS.broken_by(F.col("calories"))
    )
    return _build_upsert_sinks(flagged_df, store, LIVE_NUTRITION)


def keep_activity(store: TableStore, workouts: DataFrame) -> Sinks:
    """Maintain daily activity totals, deduplicating redelivered entries by ``entry_id``."""
    deduped_df = (
        clean_entries(workouts, WORKOUTS).drop("note").dropDuplicates(["entry_id"])
    )
    return _build_upsert_sinks(
        aggregate_daily_activity(deduped_df, DAY_KEY, "bigint"), store, LIVE_ACTIVITY
    )


def keep_weigh_ins(store: TableStore, weigh_ins: DataFrame) -> Sinks:
    """Maintain each day's latest weigh-in by measurement time, flagging implausible values."""
    measurements = ["weight_lb", "bmi", "body_fat_pct"]
    daily_df = get_latest_daily_weigh_ins(
        clean_entries(weigh_ins, WEIGH_INS), measurements=measurements
    )
    out_of_bounds = [
        bounds.broken_by(F.col(name)) for name, bounds in BODY_BOUNDS.items()
    ]
    flagged_df = daily_df.select(
        *DAY_KEY,
        "entry_id",
        F.col("parsed_at").alias("measured_at"),
        *measurements,
        F.greatest(*out_of_bounds).alias("is_outlier"),
    )
    return _build_upsert_sinks(flagged_df, store, LIVE_WEIGH_INS)


def keep_energy(store: TableStore, meals: DataFrame, workouts: DataFrame) -> Sinks:
    """Maintain daily calorie intake, calories burned and net calories.

    The streams are unioned and aggregated, as a stream-stream join would keep every entry in state.
    """
    intake = null_to_zero("calories").alias("calories_intake")
    burned = null_to_zero("calories_burned").alias("calories_burned")
    calorie_dfs = [
        clean_entries(meals, MEALS).select(*DAY_KEY, intake),
        clean_entries(workouts, WORKOUTS).select(*DAY_KEY, burned),
    ]
    daily_df = (
        union_all(calorie_dfs)
        .groupBy(*DAY_KEY)
        .agg(
            whole(F.sum("calories_intake"), "bigint").alias("calories_intake"),
            whole(F.sum("calories_burned"), "bigint").alias("calories_burned"),
        )
    )
    return _build_upsert_sinks(with_net_calories(daily_df), store, LIVE_ENERGY)


def keep_weight(store: TableStore, weigh_ins: DataFrame) -> Sinks:
    """Maintain each subject's current weight and its change since the previous weigh-in day.

    Only a subject's two most recent days matter, and an older day can never re-enter them. All
    required state is therefore stored in the target table's ``newest_days`` column.
    """
    weights_df = weighed_days(clean_entries(weigh_ins, WEIGH_INS)).select(
        *DAY_KEY, "parsed_at", "entry_id", "weight_lb"
    )
    store.create(LIVE_WEIGHT, _get_current_weights(weights_df).schema, SUBJECT_KEY)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            get_latest_daily_weigh_ins(batch_df, measurements=["weight_lb"])
        ) as incoming_df:
            existing_df = prune_to_batch_subjects(store.read(LIVE_WEIGHT), incoming_df)
            affected_df = filter_to_batch_keys(existing_df, incoming_df, SUBJECT_KEY)
            state_df = affected_df.select("subject_id", F.inline("newest_days"))
            store.upsert(
                LIVE_WEIGHT, _get_current_weights(incoming_df.unionByName(state_df))
            )

    return {LIVE_WEIGHT: weights_df.writeStream.foreachBatch(upsert_batch)}


def keep_feed_quality(store: TableStore, *streams: DataFrame) -> Sinks:
    """Track row counts, invalid dates and lateness per feed and arrival date.

    Rows with invalid dates are quarantined.
    """
    parsed_by_source = {
        feed.source: with_parsed_time(df) for feed, df in zip(FEEDS, streams)
    }
    entries_df = union_with_label(parsed_by_source, "source")
    delay_days = F.datediff("received_date", "date")
    metrics_df = (
        entries_df.withColumn("received_date", F.to_date("received_at"))
        .groupBy("source", "received_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull("date")).alias("invalid_dates"),
            F.count_if(delay_days > ON_TIME_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    invalid_df = entries_df.filter(F.isnull("date")).drop("parsed_at", "date")
    quarantine_path = f"{store.location}/{QUARANTINE_FOLDER}"
    return {
        **_build_upsert_sinks(
            metrics_df, store, FEED_QUALITY, ["source", "received_date"]
        ),
        "invalid_dates": invalid_df.writeStream.format("parquet").option(
            "path", quarantine_path
        ),
    }


# Streaming jobs, keyed by target table.
FEED_STREAMS = {
    LIVE_NUTRITION: StreamJob((MEALS.entries,), keep_nutrition),
    LIVE_ACTIVITY: StreamJob((WORKOUTS.entries,), keep_activity),
    LIVE_WEIGH_INS: StreamJob((WEIGH_INS.entries,), keep_weigh_ins),
    LIVE_ENERGY: StreamJob((MEALS.entries, WORKOUTS.entries), keep_energy),
    LIVE_WEIGHT: StreamJob((WEIGH_INS.entries,), keep_weight),
    FEED_QUALITY: StreamJob(tuple(feed.entries for feed in FEEDS), keep_feed_quality),
}


def _build_upsert_sinks(
    aggregated_df: DataFrame,
    store: TableStore,
    table: str,
    key: Sequence[str] = DAY_KEY,
) -> Sinks:
    store.create(table, aggregated_df.schema, key)
    writer = aggregated_df.writeStream.outputMode("update")
    return {
        table: writer.foreachBatch(
            lambda batch_df, _batch_id: store.upsert(table, batch_df)
        )
    }


def _get_current_weights(weights_df: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("subject_id").orderBy(F.desc("date"))
    weigh_in_struct = F.struct("date", "parsed_at", "entry_id", "weight_lb")
    latest = F.get("newest_days", 0)
    previous = F.get("newest_days", 1)
    return (
        get_latest_daily_weigh_ins(weights_df, measurements=["weight_lb"])
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .groupBy("subject_id")
        .agg(
            F.sort_array(F.collect_list(weigh_in_struct), asc=False).alias(
                "newest_days"
            )
        )
        .select(
            "subject_id",
            latest["date"].alias("latest_date"),
            latest["weight_lb"].alias("weight_lb"),
            previous["date"].alias("previous_date"),
            (latest["weight_lb"] - previous["weight_lb"]).alias("weight_change"),
            "newest_days",
        )
    )
