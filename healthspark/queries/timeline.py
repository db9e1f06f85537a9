"""Queries on each subject's stored daily records."""

from pyspark.sql import DataFrame, SparkSession

from healthspark.operators import history, quality, summaries, timeline, weight
from healthspark.schemas import BODY_COMPOSITION, LAB_RESULTS, NUTRITION_DAILY
from healthspark.sources.tables import read_daily_tables, read_table


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine nutrition, activity and body composition into one row per subject and date."""
    return timeline.daily_timeline(read_daily_tables(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day count, date range and calorie anomalies per subject and daily table."""
    report_df = quality.build_table_report(read_daily_tables(spark, data_dir).by_name())
    return report_df.withColumnRenamed("total_rows", "total_days")


def calorie_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with implausible calorie intake, with the anomaly count for each subject."""
    return quality.calorie_anomalies(read_table(spark, data_dir, NUTRITION_DAILY.name))


def summary_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 summary averages for each subject's last 7 days, formatted for display."""
    return summaries.build_summary_tiles(
        summaries.compute_summary_means(_get_recent_timeline(spark, data_dir, 7))
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each subject's last 90 days into one row per day and metric, for charting."""
    return summaries.unpivot_metrics(_get_recent_timeline(spark, data_dir, 90))


def calories_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intake, burned and net calories over each subject's full history, in long format."""
    timeline_df = daily_timeline(spark, data_dir)
    long_df = summaries.unpivot_metrics(timeline_df, metrics=summaries.CALORIE_METRICS)
    return long_df.withColumnsRenamed({"metric": "calorie_type", "value": "calories"})


def body_mass_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BMI band, fat mass and stacked muscle plus fat mass for each weigh-in day."""
    return weight.body_mass_bands(read_table(spark, data_dir, BODY_COMPOSITION.name))


def activity_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily steps and distance with their averages over each subject's last 30 days."""
    return summaries.with_metric_means(
        _get_recent_timeline(spark, data_dir, 30), ["steps", "distance"]
    )


def weight_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weight changes and same-day net calories for each subject's last 90 days."""
    return weight.weight_changes(_get_recent_timeline(spark, data_dir, 90))


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of weight change on net calories for each subject."""
    return weight.weight_trend(weight.weight_changes(daily_timeline(spark, data_dir)))


def smoothed_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weigh-in with a trend weight that smooths out day-to-day noise."""
    return weight.smoothed_weight(read_table(spark, data_dir, BODY_COMPOSITION.name))


def rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30- and 90-day rolling averages as of each timeline date."""
    return history.compute_rolling_summary(daily_timeline(spark, data_dir))


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subject's timeline by week, by month and over all time."""
    return history.compute_period_summaries(daily_timeline(spark, data_dir))


def energy_balance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calorie intake, calories burned and weight change between consecutive weigh-ins."""
    return history.compute_energy_balance_intervals(daily_timeline(spark, data_dir))


def intake_vs_bmr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's intake to the most recently measured basal metabolic rate."""
    daily_tables = read_daily_tables(spark, data_dir)
    return history.compare_intake_to_bmr(daily_tables.nutrition, daily_tables.body)


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logging coverage, streaks and the longest gap per subject and source."""
    return history.logging_gaps(read_daily_tables(spark, data_dir).by_name())


def lab_lifestyle_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric lab result with its previous value and preceding lifestyle metrics."""
    labs_df = read_table(spark, data_dir, LAB_RESULTS.name)
    return history.build_lab_lifestyle_context(
        labs_df, read_daily_tables(spark, data_dir)
    )


def _get_recent_timeline(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    return timeline.filter_recent_days(daily_timeline(spark, data_dir), days)
