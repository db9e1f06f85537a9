"""Queries across all subjects."""

from pyspark.sql import DataFrame, SparkSession

from healthspark.operators import population, quality
from healthspark.operators.lab_names import group_name_variants
from healthspark.schemas import FEEDS, LAB_RESULTS
from healthspark.sources.tables import read_daily_tables, read_table


def population_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intake, steps and abnormal lab counts by month and BMI band."""
    daily_tables = read_daily_tables(spark, data_dir)
    return population.aggregate_monthly_by_bmi_band(
        daily_tables, _read_lab_results(spark, data_dir)
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of intake, steps, weight and body fat to set outlier bounds."""
    return population.estimate_metric_quantiles(read_daily_tables(spark, data_dir))


def approx_active_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of subjects sending entries per day and per trailing 30-day window."""
    feed_dfs = [read_table(spark, data_dir, feed.entries.name) for feed in FEEDS]
    return population.estimate_active_subjects(feed_dfs)


def approx_lab_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population percentile of each subject's latest result for each test."""
    return population.estimate_lab_percentiles(_read_lab_results(spark, data_dir))


def approx_frequent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test names that account for at least 1% of all lab results."""
    frequent_tests_df = population.find_frequent_tests(
        _read_lab_results(spark, data_dir)
    )
    return frequent_tests_df.withColumnRenamed("row_count", "approx_count")


def lab_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check reported lab flags against the stored reference ranges, per laboratory and test."""
    return quality.audit_lab_flags(_read_lab_results(spark, data_dir))


def lab_name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lab test name to the most common spelling among its variants."""
    return group_name_variants(_read_lab_results(spark, data_dir))


def _read_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LAB_RESULTS.name)
