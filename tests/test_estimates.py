"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from healthspark.operators import population
from healthspark.queries import population as queries
from healthspark.queries.sql import load_sql
from tests.support import run_sql, to_sorted_tuples


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    table_by_metric = {"calories": "nutrition_daily", "steps": "activity_daily"}
    table_by_metric |= {
        "weight_lb": "body_composition",
        "body_fat_pct": "body_composition",
    }
    groups = defaultdict(list)
    for metric, table in table_by_metric.items():
        sql = f"SELECT {metric}, date FROM {table} WHERE {metric} IS NOT NULL"
        for value, day in to_sorted_tuples(run_sql(data_dir, sql)):
            groups[metric, day.replace(day=1)].append(value)

    rows = to_sorted_tuples(queries.approx_metric_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for metric, month, size, *estimates in rows:
        values = groups[metric, month]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert min(abs(rank - quantile * size) for rank in ranks) <= 0.01 * size + 1


def test_active_subject_estimates_are_close_to_exact_counts(spark, data_dir):
    subjects_by_day = defaultdict(list)
    entries = run_sql(data_dir, load_sql("shared/dated_entries"))
    for received_at, subject_id in to_sorted_tuples(
        entries, "received_at", "subject_id"
    ):
        subjects_by_day[received_at.date()].append(subject_id)

    rows = to_sorted_tuples(queries.approx_active_subjects(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (day, len(ids)) for day, ids in subjects_by_day.items()
    ]
    for day, _, daily_estimate, rolling_estimate in rows:
        recent_subjects = {
            s
            for days_ago in range(31)
            for s in subjects_by_day.get(day - timedelta(days_ago), ())
        }
        assert daily_estimate == pytest.approx(
            len(set(subjects_by_day[day])), rel=0.05, abs=2
        )
        assert rolling_estimate == pytest.approx(len(recent_subjects), rel=0.05, abs=2)


def test_active_subject_estimates_are_accurate_at_high_cardinality(spark):
    day = F.date_add(F.lit("2025-03-01"), (F.col("id") % 3).cast("int"))
    feed_df = spark.range(600_000).select(
        F.col("id").alias("subject_id"), day.alias("received_at")
    )
    estimates = [
        row[-1]
        for row in to_sorted_tuples(
            population.estimate_active_subjects([feed_df, feed_df])
        )
    ]
    assert estimates == pytest.approx([200_000, 400_000, 600_000], rel=0.03)


def test_approx_percentiles_are_close_to_exact_ranks(spark, data_dir):
    exact_sql = """
        SELECT subject_id, test_name, test_date, coalesce(result_unit, '') AS unit, result_value,
            count(*) OVER (PARTITION BY test_name, unit),
            100 * cume_dist() OVER (PARTITION BY test_name, unit ORDER BY result_value)
        FROM lab_results
        WHERE result_value IS NOT NULL
        QUALIFY test_date = max(test_date) OVER (PARTITION BY subject_id, test_name)
    """
    expected = to_sorted_tuples(run_sql(data_dir, exact_sql))
    rows = to_sorted_tuples(queries.approx_lab_percentiles(spark, data_dir))
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected]
    assert [row[-1] for row in rows] == pytest.approx(
        [row[-1] for row in expected], abs=1
    )


def test_percentiles_are_monotonic_for_large_sharded_population(spark):
    size = 50_000
    labs_df = spark.range(size).selectExpr(
        "id AS subject_id",
        "DATE '2025-03-01' AS test_date",
        "'GLUCOSE' AS test_name",
        "string(NULL) AS result_unit",
        "double(id * id) AS result_value",
    )
    ranked_df = population.estimate_lab_percentiles(labs_df, results_per_shard=1000)
    percentiles = [
        percentile
        for _, percentile in to_sorted_tuples(ranked_df, "subject_id", "percentile")
    ]
    assert len(percentiles) == size and percentiles == sorted(percentiles)
    assert (
        max(abs(p - 100 * rank / size) for rank, p in enumerate(percentiles, start=1))
        < 1
    )
