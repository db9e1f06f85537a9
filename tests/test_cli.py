"""End-to-end CLI tests, from ingesting a subject's inbox files to dashboards and downloads."""

import json
import shutil
import sys

import pytest

from healthspark.cli import main
from healthspark.queries.sql import load_sql
from tests.inbox import write_inbox
from tests.support import assert_same_rows, run_sql


def run(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*args, *flags])


def test_import_stream_backfill_compact_and_report(
    spark, awkward_dir, tmp_path, store, capsys
):
    exports_dir = tmp_path / "landing" / "export_files"
    exports_dir.mkdir(parents=True)
    shutil.copy(f"{awkward_dir}/export_files.parquet", exports_dir)
    assert run("import", data=awkward_dir, store=store.location) == 0
    assert (
        run("stream", "workouts", landing=exports_dir.parent, store=store.location) == 0
    )
    assert run("backfill", "weigh_ins", input=awkward_dir, store=store.location) == 0
    assert run("compact", store=store.location) == 0
    assert "activity_daily/00000001-replace" in capsys.readouterr().out
    assert run("quality", store=store.location) == 0
    assert "calorie_anomalies" in capsys.readouterr().out
    assert run("show", "workouts_refused", store=store.location) == 0
    assert "malformed" in capsys.readouterr().out

    expected = run_sql(awkward_dir, load_sql("stream_export_loads"))
    assert_same_rows(
        store.read("activity_daily").select(expected.column_names), expected
    )
    assert not store.read("body_composition_rebuilt").isEmpty()


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    assert run("query", "logging_gaps", data=awkward_dir, output=tmp_path / "gaps") == 0
    expected = run_sql(awkward_dir, load_sql("logging_gaps"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "gaps")), expected)


@pytest.mark.parametrize(
    "words, hint",
    [
        (["quality"], "no table"),
        (["publish"], "jdbc.url"),
        (["refresh", "--input={folder}/nowhere", "--reports=text"], "input folder"),
        (
            ["refresh", "--input={folder}", "--source=meals", "--run-id=a b"],
            "folder name",
        ),
        (
            ["download", "--output={folder}/out", "--requests={folder}/none.json"],
            "does not exist",
        ),
        (
            ["download", "--output={folder}/out", "--requests={folder}/typo.json"],
            "a subject_id",
        ),
    ],
)
def test_user_error_logs_message_and_returns_nonzero_exit_code(
    store, tmp_path, caplog, words, hint
):
    (tmp_path / "typo.json").write_text(
        '{"request_id": 1, "subject": 7, "preset": "All Time"}'
    )
    assert (
        run(*(arg.format(folder=tmp_path) for arg in words), store=store.location) == 1
    )
    assert hint in caplog.text


@pytest.mark.parametrize(
    "words", [["refresh", "--input"], ["stream", "lab_reports", "--landing"]]
)
def test_missing_pdfplumber_fails_before_loading_data(
    store, tmp_path, caplog, monkeypatch, words
):
    monkeypatch.setitem(sys.modules, "pdfplumber", None)
    assert run(*words, write_inbox(tmp_path / "inbox"), store=store.location) == 1
    assert "needs pdfplumber" in caplog.text
    assert store.names() == []
