"""Compare corpus queries with their reference SQL and check their physical plans."""

import re

import pytest

from healthspark import session
from healthspark.llm import joins, queries, sql
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_lines, sql.REPEATED_LINES_SQL),
    ],
    ids=["benchmark_contamination", "repeated_lines"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    assert_same_rows(query(spark, corpus_dir), run_corpus_sql(corpus_dir, statement))


@pytest.fixture
def whole_plan(spark, odd_corpus, monkeypatch):
    """Yield a function returning the plans of a query and its staged DataFrames, with auto-broadcast off."""
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return session.materialize(df)

    monkeypatch.setattr(joins, "materialize", record_plan_and_materialize)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda query: "\n".join(
            [get_physical_plan(query(spark, odd_corpus)), *plans]
        )


def test_line_hashes_are_range_partitioned_and_sorted_once_without_python_udfs(
    whole_plan,
):
    plan = whole_plan(queries.repeated_lines)
    assert re.search(
        r"Sort \[line_hash.*DESC.*line_no.*\n.*Exchange rangepartitioning", plan
    )
    assert plan.count("Sort [line_hash") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_ngrams_are_broadcast_joined_to_benchmark_without_shuffle_or_python_udfs(
    whole_plan,
):
    plan = whole_plan(queries.benchmark_contamination)
    probe_plan = re.search(r"(?s)BroadcastHashJoin \[xxhash64\(slice.*?FileScan", plan)[
        0
    ]
    assert "posexplode" in probe_plan and "Exchange" not in probe_plan
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_pii_detection_uses_no_shuffle_or_python_udfs(whole_plan):
    assert not re.search(
        "Exchange|Python|Pandas|Arrow", whole_plan(queries.personal_data_spans)
    )
