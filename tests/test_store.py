"""The table store: merging, repeating, stopping and reshaping."""

import random
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from healthspark.errors import MissingTable, RunStopped, SchemaMismatch
from healthspark.operators.merge import prune_to_batch_subjects
from healthspark.plans import maintenance
from healthspark.schemas import (
    ACTIVITY_DAILY,
    DAY_KEY,
    ADDED_NUTRIENTS,
    NUTRITION_DAILY,
    NUTRITION_DAILY_OLD,
    STORED_TABLES,
)
from healthspark.sources.filesystem import Folder
from healthspark.sources.store import TableStore
from tests.support import create_df, to_sorted_tuples

TABLE = ACTIVITY_DAILY.name


def days(spark, steps_by_day):
    rows = [
        {"subject_id": 1, "date": date(2025, 3, day), "steps": steps}
        for day, steps in steps_by_day.items()
    ]
    return create_df(spark, ACTIVITY_DAILY, rows).coalesce(1)


def steps(rows):
    return [(day.day, count) for day, count in to_sorted_tuples(rows, "date", "steps")]


@pytest.fixture
def loaded(spark, store):
    store.replace(TABLE, days(spark, {1: 10, 2: 20}), DAY_KEY)
    return store


def test_an_upsert_replaces_whole_rows_and_the_last_one_wins(spark, loaded):
    loaded.upsert(TABLE, days(spark, {2: 21, 3: 30}))
    loaded.upsert(TABLE, days(spark, {2: None}))
    loaded.append(TABLE, days(spark, {4: 40}))
    reopened = TableStore(spark, loaded.location)
    assert steps(reopened.read(TABLE)) == [(1, 10), (2, None), (3, 30), (4, 40)]


def test_a_labelled_batch_is_applied_once_and_can_be_read_past(spark, loaded):
    for _ in range(2):
        loaded.append(TABLE, days(spark, {3: 30}), label="run-1")
    loaded.compact(TABLE)
    loaded.append(TABLE, days(spark, {3: 30}), label="run-1")
    assert steps(loaded.read(TABLE)) == [(1, 10), (2, 20), (3, 30)]
    assert steps(loaded.read(TABLE, before="run-1")) == [(1, 10), (2, 20)]


def test_a_write_that_fails_or_is_refused_leaves_the_table_as_it_was(spark, loaded):
    def refuse(_table, rows):
        assert steps(rows) == [(2, 99)]
        raise RunStopped

    failing = days(spark, {2: 99}).withColumn(
        "steps", F.raise_error("lost").cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        loaded.upsert(TABLE, failing, label="run-1")
    with pytest.raises(RunStopped):
        TableStore(spark, loaded.location, refuse).upsert(
            TABLE, days(spark, {2: 99}), "run-1"
        )
    assert steps(loaded.read(TABLE)) == [(1, 10), (2, 20)]

    loaded.upsert(TABLE, days(spark, {2: 22}), label="run-1")
    assert steps(loaded.read(TABLE)) == [(1, 10), (2, 22)]


def get_batch_names(rows):
    return sorted({Path(file).parent.name for file in rows.inputFiles()})


def test_any_mix_of_writes_and_merges_behaves_like_a_dictionary(spark, loaded):
    store = TableStore(spark, loaded.location, max_batches=3)
    expected = {1: 10, 2: 20}
    earlier_reader = store.read(TABLE)
    pick = random.Random(4)
    for _ in range(9):
        batch = {
            day: pick.choice([None, *range(5)]) for day in pick.sample(range(1, 12), 2)
        }
        write = store.upsert if batch.keys() & expected.keys() else store.append
        write(TABLE, days(spark, batch))
        expected |= batch
        assert steps(store.read(TABLE)) == sorted(expected.items())
        assert len(get_batch_names(store.read(TABLE))) <= 3
    assert steps(earlier_reader) == [(1, 10), (2, 20)]


def test_small_batches_are_merged_without_rewriting_a_large_table(spark, store):
    large = days(spark, {1: 0}).withColumn(
        "subject_id", F.expr("explode(sequence(1L, 20000L))")
    )
    store = TableStore(spark, store.location, max_batches=2)
    store.replace(TABLE, large, DAY_KEY)
    store.upsert(TABLE, days(spark, {1: 10}))
    store.append(TABLE, days(spark, {2: 20}))
    assert get_batch_names(store.read(TABLE)) == ["00000001-replace", "00000004-upsert"]
    assert [Path(f).name for f in store.superseded()] == [
        "00000002-upsert",
        "00000003-append",
    ]

    store.compact(TABLE)
    assert get_batch_names(store.read(TABLE)) == ["00000005-replace"]
    assert steps(store.read(TABLE).filter("subject_id = 1")) == [(1, 10), (2, 20)]


def test_a_write_costs_the_same_after_ten_and_ten_thousand_commits(
    spark, tmp_path, monkeypatch
):
    calls = Counter()

    def counted(method):
        def call(*arguments):
            calls[method.__name__] += 1
            return method(*arguments)

        return call

    def calls_after(commits):
        store = TableStore(spark, str(tmp_path / str(commits)))
        store.replace(TABLE, days(spark, {1: 10}), DAY_KEY)
        table = tmp_path / str(commits) / TABLE
        for number in range(2, commits):
            (folder := table / f"{number:08d}-alter").mkdir()
            shutil.copy(table / "00000001-replace" / "_commit.json", folder)
        (table / "_head.json").unlink()
        store.upsert(TABLE, days(spark, {2: 20}))
        calls.clear()
        store.upsert(TABLE, days(spark, {2: 21}), label="run-1")
        assert steps(store.read(TABLE)) == [(1, 10), (2, 21)]
        return dict(calls)

    for name in ("exists", "children", "size", "read_json", "write_note", "move"):
        monkeypatch.setattr(Folder, name, counted(getattr(Folder, name)))
    assert calls_after(10) == calls_after(10_000)
    assert "children" not in calls


def test_torn_notes_are_made_up_for_by_listing(spark, loaded):
    loaded.append(TABLE, days(spark, {3: 30}), label="run-1")
    table = Path(loaded.location.removeprefix("file:")) / TABLE
    for note in ("_head.json", "_labels/run-1.json"):
        # Cut off on purpose, as a crash would leave it.
        (table / note).write_text('{"batch": "000')
    loaded.append(TABLE, days(spark, {3: 30}), label="run-1")
    loaded.append(TABLE, days(spark, {4: 40}))
    assert steps(loaded.read(TABLE)) == [(1, 10), (2, 20), (3, 30), (4, 40)]


def test_a_small_batch_reads_a_small_part_of_the_table(spark, store):
    scattered = spark.range(1_000_000, numPartitions=2).selectExpr(
        "id * 7919 % 1000000 subject_id"
    )
    stored = store.replace(TABLE, scattered, ["subject_id"])
    near = prune_to_batch_subjects(
        stored, spark.createDataFrame([(5,), (999_000,)], "subject_id long")
    )
    assert sorted(near.collect()) == [(5,), (999_000,)]
    scan = near._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    assert prune_to_batch_subjects(stored, stored) is stored


def test_the_highest_id_is_kept_with_each_commit(spark, store):
    store.replace("numbered", spark.range(5, 9), ["id"])
    store.append("numbered", spark.range(40, 42))
    store.append("numbered", spark.range(2))
    assert store.highest_id("numbered") == 41


def test_rows_that_do_not_fit_are_refused(spark, loaded):
    rows = days(spark, {3: 30})
    retyped = rows.withColumn("steps", F.col("steps").cast("bigint"))
    for misfit in (retyped, rows.withColumn("stepz", F.lit(1)), rows.drop("date")):
        with pytest.raises(SchemaMismatch):
            loaded.upsert(TABLE, misfit)
    with pytest.raises(MissingTable):
        loaded.upsert("elsewhere", rows)


def test_preparing_a_store_keeps_data_and_can_be_repeated(spark, loaded):
    loaded.replace("daily_health_summary", days(spark, {1: 1}))
    created = maintenance.ensure_tables(loaded)
    assert created == ["nutrition_daily", "body_composition", "lab_results"]
    assert maintenance.ensure_tables(loaded) == []
    assert to_sorted_tuples(maintenance.describe_store(loaded)) == sorted(
        (
            table.name,
            field.name,
            place,
            field.dataType.simpleString(),
            2 * (table.name == TABLE),
        )
        for table in STORED_TABLES
        for place, field in enumerate(table.schema, start=1)
    )


def test_a_dropped_table_can_be_created_again_empty(loaded):
    loaded.drop(TABLE)
    assert loaded.names() == []
    loaded.create(TABLE, ACTIVITY_DAILY.schema, DAY_KEY)
    assert steps(loaded.read(TABLE)) == []


def test_migration_adds_only_absent_columns_as_null(spark, store):
    old = create_df(spark, NUTRITION_DAILY_OLD, [{"subject_id": 1, "calories": 900}])
    store.replace(NUTRITION_DAILY.name, old, DAY_KEY)
    assert maintenance.migrate_tables(store, [NUTRITION_DAILY]) == list(ADDED_NUTRIENTS)
    assert maintenance.migrate_tables(store, [NUTRITION_DAILY]) == []
    assert to_sorted_tuples(store.read(NUTRITION_DAILY.name), "calories", "iron") == [
        (900, None)
    ]
