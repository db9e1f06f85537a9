"""Stage a batch of feed entries or upsert it into stored tables."""

import logging
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from healthspark.operators.daily import (
    aggregate_daily_activity,
    get_latest_daily_weigh_ins,
)
from healthspark.operators.entries import (
    clean_entries,
    drop_invalid_dates,
    cast_numeric_columns,
    with_parsed_time,
)
from healthspark.operators.merge import get_overwritten_values, with_created_at
from healthspark.operators.timeline import compute_activity_changes, daily_timeline
from healthspark.schemas import (
    BODY_COMPOSITION,
    DAY_KEY,
    MEASUREMENTS,
    WEIGH_INS,
    WORKOUTS,
    Feed,
)
from healthspark.session import cached, materialize
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DailyTables

logger = logging.getLogger(__name__)

TIMELINE_TABLE = "timeline"


class StagedExtract(NamedTuple):
    location: str
    dropped_rows: int


def stage_entries(
    entries_df: DataFrame, feed: Feed, staging_folder: str
) -> StagedExtract:
    """Write cleaned entries to a new Parquet folder and count rows dropped for invalid dates."""
    location = f"{staging_folder}/{feed.source}-{uuid.uuid4().hex}"
    observation = Observation()
    invalid_count = F.count_if(F.isnull("parsed_at")).alias("invalid")
    parsed_df = with_parsed_time(entries_df).observe(observation, invalid_count)
    cast_numeric_columns(drop_invalid_dates(parsed_df), feed).drop(
        "time_text", "note"
    ).write.parquet(location)
    if dropped_count := observation.get["invalid"]:
        logger.warning(
            "%s: dropped %s rows with invalid dates", feed.source, dropped_count
        )
    return StagedExtract(location, dropped_count)


def upsert_weigh_ins(
    store: TableStore, entries_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the latest weigh-in for each day and return the overwritten values.

    The overwritten values are saved to ``body_changes`` before the upsert runs.
    """
    table = BODY_COMPOSITION
    daily_df = with_created_at(
        get_latest_daily_weigh_ins(clean_entries(entries_df, WEIGH_INS)), run_time
    ).select(table.columns)
    with cached(daily_df) as batch_df:
        overwritten_df = get_overwritten_values(
            store.read(table.name), batch_df, MEASUREMENTS
        )
        changes_df = store.replace("body_changes", overwritten_df)
        store.upsert(table.name, batch_df)
    return changes_df


def write_timeline(store: TableStore, daily_tables: DailyTables) -> None:
    """Build the full timeline and overwrite the timeline table."""
    store.replace(TIMELINE_TABLE, daily_timeline(daily_tables), DAY_KEY)


def merge_workouts_into_timeline(store: TableStore, entries_df: DataFrame) -> DataFrame:
    """Incrementally update the stored timeline, upserting only the days the workouts affect.

    The upserted rows are saved to ``timeline_changes`` and returned.
    """
    activity_df = materialize(
        aggregate_daily_activity(clean_entries(entries_df, WORKOUTS))
    )
    changes_df = store.replace(
        "timeline_changes",
        compute_activity_changes(store.read(TIMELINE_TABLE), activity_df),
    )
    store.upsert(TIMELINE_TABLE, changes_df.drop("change"))
    return changes_df
