"""Population-level statistics across all subjects.

Grouping by month or by a common test puts a large share of a table under one key, so these
aggregations use sums and fixed-size mergeable sketches that support map-side aggregation.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthspark.functions.health import bmi_band
from healthspark.functions.text import null_to_empty
from healthspark.operators.rows import last_per_key, union_all
from healthspark.operators.skew import KeySalter
from healthspark.schemas import LAB_KEY
from healthspark.sources.tables import DailyTables

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# A population is summarised by 2 ** 7 evenly spaced quantiles, 0.8 percentile points apart.
PERCENTILE_GRID_BITS = 7
RESULTS_PER_SHARD = 1_000_000


def aggregate_monthly_by_bmi_band(daily: DailyTables, labs: DataFrame) -> DataFrame:
    """Aggregate intake, steps and lab counts by month and BMI band, weighting subjects equally."""
    lab_days = labs.select(
        "subject_id", F.col("test_date").alias("date"), "id", "is_abnormal"
    )
    bmi_date = F.when(F.col("bmi").isNotNull(), F.col("date"))
    subject_months = (
        union_all([*daily, lab_days])
        .groupBy("subject_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_if(F.isnull("id")).alias("daily_rows"),
            F.coalesce(bmi_band(F.max_by("bmi", bmi_date)), F.lit("Unknown")).alias(
                "bmi_band"
            ),
            F.avg("calories").alias("calories"),
            F.avg("steps").alias("steps"),
            F.count("id").alias("lab_tests"),
            F.count_if("is_abnormal").alias("abnormal_tests"),
        )
    )
    return (
        subject_months.filter(F.col("daily_rows") > 0)
        .groupBy("month_start", "bmi_band")
        .agg(
            F.count("*").alias("subjects"),
            F.avg("calories").alias("avg_calories"),
            F.avg("steps").alias("avg_steps"),
            F.sum("lab_tests").alias("lab_tests"),
            F.sum("abnormal_tests").alias("abnormal_tests"),
        )
    )


def estimate_metric_quantiles(daily: DailyTables) -> DataFrame:
    """Estimate monthly quantiles of intake, steps, weight and body fat."""

    def to_long_format(df: DataFrame, *metrics: str) -> DataFrame:
        return df.unpivot("date", list(metrics), "metric", "value")

    metric_values = union_all(
        [
            to_long_format(daily.nutrition, "calories"),
            to_long_format(daily.activity, "steps"),
            to_long_format(daily.body, "weight_lb", "body_fat_pct"),
        ]
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        metric_values.filter(F.col("value").isNotNull())
        .groupBy("metric", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_subjects(
    feeds: Iterable[DataFrame], lookback_days: int = 30
) -> DataFrame:
    """Estimate distinct active subjects per received date and over a trailing window.

    The window covers the received date and the ``lookback_days`` days before it.
    """
    arrivals = union_all(feed.select("subject_id", "received_at") for feed in feeds)
    daily_sketches = arrivals.groupBy(F.to_date("received_at").alias("sent_on")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("subject_id", DISTINCT_SKETCH_BITS).alias("senders"),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("sent_on", "days_later").alias("received_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("entry_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("senders"))).alias(
                "subjects_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias(
                f"subjects_{lookback_days}"
            ),
        )
        .filter(F.col("entry_rows").isNotNull())
    )


def estimate_lab_percentiles(
    labs: DataFrame, results_per_shard: int = RESULTS_PER_SHARD
) -> DataFrame:
    """Estimate the percentile rank of each subject's latest result for each test.

    Each result is ranked against all values with the same test name and unit.
    """
    population_key = ["test_name", "result_unit"]
    numeric_results = labs.filter(F.col("result_value").isNotNull()).select(
        *LAB_KEY, null_to_empty("result_unit").alias("result_unit"), "result_value"
    )
    grid_size = 2**PERCENTILE_GRID_BITS
    probabilities = [(i + 1) / grid_size for i in range(grid_size)]
    quantile_grids = numeric_results.groupBy(*population_key).agg(
        F.count("*").alias("population_size"),
        F.percentile_approx("result_value", probabilities, QUANTILE_ACCURACY).alias(
            "grid"
        ),
    )
    latest_results = last_per_key(
        numeric_results, ["subject_id", "test_name"], ["test_date"]
    )
    salter = KeySalter(numeric_results, population_key, results_per_shard)
    grid_rank = _count_at_or_below(
        F.col("grid"), F.col("result_value"), PERCENTILE_GRID_BITS
    )
    return (
        salter.split(latest_results, "subject_id")
        .join(salter.replicate(quantile_grids), [*population_key, "shard"])
        .select(
            "subject_id",
            "test_name",
            "test_date",
            "result_unit",
            "result_value",
            "population_size",
            (100 * grid_rank / grid_size).alias("percentile"),
        )
    )


def find_frequent_tests(labs: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the tests that account for at least ``min_percent`` of all results, with counts."""
    total_rows = labs.agg(F.count("*")).scalar()
    return (
        labs.groupBy("test_name")
        .agg(F.count("*").alias("row_count"))
        .withColumn("total_rows", total_rows)
        .filter(100 * F.col("row_count") >= min_percent * F.col("total_rows"))
    )


def _count_at_or_below(sorted_array: Column, value: Column, size_bits: int) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    The array must be sorted in ascending order and have at most ``2 ** size_bits`` elements.
    """

    def advance(count: Column, stride: Column) -> Column:
        is_at_or_below = F.try_element_at(sorted_array, count + stride) <= value
        return F.when(is_at_or_below, count + stride).otherwise(count)

    strides = [2**bit for bit in range(size_bits, -1, -1)]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
