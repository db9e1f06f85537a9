"""Tests for daily aggregation options and batch job output tables."""

from datetime import datetime

import pytest

from healthspark.operators import daily
from healthspark.operators.entries import clean_entries
from healthspark.operators.lab_extract import extract_lab_records
from healthspark.operators.rows import last_per_key
from healthspark.operators.timeline import daily_timeline
from healthspark.plans import feed_batches
from healthspark.plans.backfill import backfill
from healthspark.plans.maintenance import import_tables
from healthspark.queries.sql import load_sql
from healthspark.schemas import (
    BODY_COMPOSITION,
    DAILY_TABLES,
    DAY_KEY,
    MEALS,
    WEIGH_INS,
    WORKOUTS,
)
from healthspark.sources.tables import DailyTables, DataFolder
from tests.support import assert_same_rows, create_df, run_sql, to_sorted_tuples

RUN_TIME = datetime(2026, 1, 1)


@pytest.fixture
def tables(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def test_daily_activity_can_be_limited_to_latest_workout(spark):
    rows = [
        {"subject_id": 1, "time_text": "2025-03-01 07:00:00", "calories_burned": "300"},
        {
            "subject_id": 1,
            "time_text": "2025-03-01 18:00:00",
            "calories_burned": "1,000",
        },
    ]
    workouts_df = clean_entries(create_df(spark, WORKOUTS.entries, rows), WORKOUTS)
    assert to_sorted_tuples(
        daily.aggregate_daily_activity(workouts_df), "calories_burned"
    ) == [(1300,)]
    sessions_df = daily.aggregate_daily_activity(
        workouts_df, by=[*DAY_KEY, "parsed_at"]
    )
    assert to_sorted_tuples(
        last_per_key(sessions_df, DAY_KEY, ["parsed_at"]), "calories_burned"
    ) == [(1000,)]


def test_weigh_ins_can_be_ordered_by_raw_timestamp_string(spark):
    rows = [
        {"subject_id": 1, "time_text": "March 1, 2025 6:30:00 AM", "weight_lb": 180.0},
        {"subject_id": 1, "time_text": "March 1, 2025 10:15:00 PM", "weight_lb": 182.0},
    ]
    weigh_ins_df = clean_entries(create_df(spark, WEIGH_INS.entries, rows), WEIGH_INS)
    assert to_sorted_tuples(
        daily.get_latest_daily_weigh_ins(weigh_ins_df), "weight_lb"
    ) == [(182,)]
    assert to_sorted_tuples(
        daily.get_latest_daily_weigh_ins(weigh_ins_df, order_by=["time_text"]),
        "weight_lb",
    ) == [(180,)]


def test_weigh_in_upsert_sets_timestamp_only_on_upserted_rows(
    awkward_dir, tables, store
):
    import_tables(tables, store, [BODY_COMPOSITION])
    entries_df = tables.read(WEIGH_INS.entries.name)
    assert not feed_batches.upsert_weigh_ins(store, entries_df, RUN_TIME).isEmpty()
    assert feed_batches.upsert_weigh_ins(store, entries_df, RUN_TIME).isEmpty()
    expected_sql = f"""
        WITH batch AS ({load_sql("latest_weigh_in_per_day")})
        SELECT * FROM body_composition ANTI JOIN batch USING (subject_id, date)
        UNION ALL
        SELECT * EXCLUDE (entry_id, measured_at), TIMESTAMP '{RUN_TIME}' FROM batch
    """
    assert_same_rows(
        store.read(BODY_COMPOSITION.name), run_sql(awkward_dir, expected_sql)
    )


def test_repeated_timeline_merge_matches_full_rebuild(tables, store):
    import_tables(tables, store, DAILY_TABLES)
    feed_batches.write_timeline(store, DailyTables.read(store))
    entries_df = tables.read(WORKOUTS.entries.name)
    for _ in range(2):
        changes_df = feed_batches.merge_workouts_into_timeline(store, entries_df)
    daily_activity_df = daily.aggregate_daily_activity(
        clean_entries(entries_df, WORKOUTS)
    )
    assert (
        to_sorted_tuples(changes_df, "change")
        == [("updated",)] * daily_activity_df.count()
    )
    store.upsert(WORKOUTS.target.name, daily_activity_df)
    assert_same_rows(
        store.read(feed_batches.TIMELINE_TABLE), daily_timeline(DailyTables.read(store))
    )


def test_backfill_records_rejected_files(awkward_dir, tables, store):
    backfill(tables.read("export_files"), MEALS, store)
    checks_sql = load_sql("export_file_checks")
    expected = run_sql(
        awkward_dir, f"FROM ({checks_sql}) WHERE source = 'meals' AND status <> 'ok'"
    )
    assert_same_rows(
        store.read("meals_refused").select(expected.column_names), expected
    )
