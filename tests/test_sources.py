"""Tests for report decoders, staging, and file writing and listing. All reports are synthetic."""

import sys
import zlib
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from healthspark.operators.lab_extract import extract_lab_records
from healthspark.plans.feed_batches import stage_entries
from healthspark.queries.sql import load_sql
from healthspark.schemas import WORKOUTS
from healthspark.session import settings
from healthspark.sources import folders, pdf
from healthspark.sources.folders import write_files
from healthspark.sources.tables import read_table
from tests.inbox import write_inbox_file
from tests.support import run_sql, to_sorted_tuples


def test_pdfplumber_adapter_returns_text_per_page(monkeypatch):
    def fake_open(file):
        pages = [
            SimpleNamespace(extract_text=part.decode)
            for part in file.read().split(b"|")
        ]
        return nullcontext(SimpleNamespace(pages=pages))

    monkeypatch.setitem(sys.modules, "pdfplumber", SimpleNamespace(open=fake_open))
    assert pdf.pdfplumber_pages(b"one|two") == ["one", "two"]


def test_staging_uses_unique_location_and_counts_dropped_rows(
    spark, awkward_dir, tmp_path
):
    entries_df = read_table(spark, awkward_dir, WORKOUTS.entries.name)
    first_run, second_run = (
        stage_entries(entries_df, WORKOUTS, str(tmp_path)) for _ in range(2)
    )
    valid_rows = run_sql(awkward_dir, load_sql("stage_workout_extract"))
    assert first_run.location != second_run.location
    assert first_run.dropped_rows == entries_df.count() - len(valid_rows) > 0


@pytest.mark.parametrize("path", ["../outside.csv", "/outside.csv"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    chunks_df = spark.createDataFrame([(path, "text")], "path string, text string")
    with pytest.raises(Exception, match="is not a path inside"):
        write_files(chunks_df, str(tmp_path / "inside"))
    assert not list(tmp_path.rglob("*.csv"))


def test_write_files_preserves_content_and_order_across_arrow_batches(spark, tmp_path):
    chunks_df = spark.range(60).selectExpr(
        "concat(id % 3, '.txt') path", "concat(id, 'é') text", "id"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_files(chunks_df, str(tmp_path), ["id"])
    assert {path.name: path.read_text("utf-8") for path in tmp_path.iterdir()} == {
        f"{file_index}.txt": "".join(f"{n}é" for n in range(file_index, 60, 3))
        for file_index in range(3)
    }


def test_list_subject_files_uses_paginated_listing_or_manifest(
    spark, tmp_path, monkeypatch
):
    def list_subject_ids():
        return to_sorted_tuples(
            folders.list_subject_files(spark, str(tmp_path), "meals"), "subject_id"
        )

    monkeypatch.setattr(folders, "_NAMES_PER_BATCH", 3)
    for subject_id in range(20):
        write_inbox_file(tmp_path, "meals", subject_id, "diary.csv", "")
    assert list_subject_ids() == [(subject_id,) for subject_id in range(20)]
    spark.range(18, 25).toDF("subject_id").write.parquet(
        str(tmp_path / folders.SUBJECT_MANIFEST)
    )
    assert list_subject_ids() == [(18,), (19,)]
