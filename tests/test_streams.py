"""Tests for streaming jobs with out-of-order data, replayed batches and crashes."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from healthspark.plans.maintenance import import_tables
from healthspark.queries.sql import load_sql
from healthspark.schemas import ACTIVITY_DAILY, WORKOUTS
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DataFolder
from healthspark.streaming import feeds
from healthspark.streaming.files import build_export_stream_job
from healthspark.streaming.jobs import replay
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


class CrashingStore(TableStore):
    """Store that raises after each upsert or append, before Spark can checkpoint the micro-batch."""

    def upsert(self, *args):
        super().upsert(*args)
        raise OSError("simulated crash")

    def append(self, *args):
        super().append(*args)
        raise OSError("simulated crash")


def run_with_injected_crash(job, data_dir, landing_dir, store, arrival_order=None):
    """Stream each input in two halves, crashing and restarting the job on the second.

    Rows arrive in random order unless `arrival_order` lists columns to sort by.
    """

    def write_input_half(half_index):
        for table in job.inputs:
            rows = pq.read_table(f"{data_dir}/{table.name}.parquet")
            rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
            if arrival_order:
                rows = rows.sort_by([(name, "ascending") for name in arrival_order])
            midpoint = len(rows) // 2
            (landing_dir / table.name).mkdir(parents=True, exist_ok=True)
            batch = rows[midpoint:] if half_index else rows[:midpoint]
            pq.write_table(batch, landing_dir / table.name / f"{half_index}.parquet")

    write_input_half(0)
    job.catch_up(str(landing_dir), store)
    write_input_half(1)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(str(landing_dir), CrashingStore(store.spark, store.location))
    job.catch_up(str(landing_dir), store)


def assert_matches_sql(df, data_dir, query_name):
    expected = run_sql(data_dir, load_sql(query_name))
    assert_same_rows(df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "table, statement",
    [
        (feeds.LIVE_NUTRITION, "stream_daily_nutrition"),
        (feeds.LIVE_ACTIVITY, "stream_distinct_activity"),
        (feeds.LIVE_WEIGH_INS, "stream_latest_weigh_in"),
        (feeds.LIVE_ENERGY, "stream_net_calories"),
        (feeds.LIVE_WEIGHT, "stream_weight_change"),
    ],
)
def test_live_tables_handle_out_of_order_data_and_crash_recovery(
    awkward_dir, tmp_path, store, table, statement
):
    run_with_injected_crash(
        feeds.FEED_STREAMS[table], awkward_dir, tmp_path / "landing", store
    )
    assert_matches_sql(store.read(table), awkward_dir, statement)


def test_invalid_rows_are_quarantined_exactly_once(spark, awkward_dir, tmp_path, store):
    job = feeds.FEED_STREAMS[feeds.FEED_QUALITY]
    run_with_injected_crash(job, awkward_dir, tmp_path / "landing", store)
    assert_matches_sql(
        store.read(feeds.FEED_QUALITY), awkward_dir, "stream_feed_quality"
    )

    quarantined_df = spark.read.parquet(f"{store.location}/{feeds.QUARANTINE_FOLDER}")
    invalid_rows = run_sql(
        awkward_dir, f"FROM ({load_sql('parse_timestamps')}) WHERE date IS NULL"
    )
    assert to_sorted_tuples(quarantined_df, "source", "entry_id") == to_sorted_tuples(
        invalid_rows, "source", "entry_id"
    )


def test_keeps_latest_export_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, store
):
    import_tables(DataFolder(spark, awkward_dir), store, [ACTIVITY_DAILY])
    run_with_injected_crash(
        build_export_stream_job(WORKOUTS), awkward_dir, tmp_path / "landing", store
    )
    assert_matches_sql(
        store.read(ACTIVITY_DAILY.name), awkward_dir, "stream_export_loads"
    )

    checks_sql = load_sql("export_file_checks")
    rejected_files = run_sql(
        awkward_dir, f"FROM ({checks_sql}) WHERE source = 'workouts' AND status <> 'ok'"
    )
    assert_same_rows(
        store.read("workouts_refused").select(rejected_files.column_names),
        rejected_files,
    )


def test_replay_runs_multiple_micro_batches_and_preserves_session_conf(
    spark, awkward_dir, tmp_path, store
):
    job = replace(feeds.FEED_STREAMS[feeds.LIVE_NUTRITION], partitions=2)
    original_conf = spark.conf.getAll
    replay(
        job, DataFolder(spark, awkward_dir), str(tmp_path / "landing"), store, waves=3
    )
    checkpoint_dir = (
        Path(store.location.removeprefix("file:")) / "_progress" / feeds.LIVE_NUTRITION
    )
    assert sorted(path.name for path in checkpoint_dir.glob("commits/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    assert sorted(path.name for path in checkpoint_dir.glob("state/0/[0-9]*")) == [
        "0",
        "1",
    ]
    assert spark.conf.getAll == original_conf
