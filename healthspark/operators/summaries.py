"""Averages, chart series and display tables computed from timeline rows.

``by`` is the grouping key. It defaults to the subject but can also identify a dashboard request.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.numbers import format_display_number
from healthspark.functions.timestamps import day_text
from healthspark.operators.timeline import TIMELINE_VALUE_COLUMNS, with_fat_mass
from healthspark.operators.weight import MIN_TREND_PAIRS
from healthspark.schemas import SUBJECT_KEY

# The dashboard's summary metrics, the subset displayed as integers, and the chart series.
SUMMARY_METRICS = (
    "calories_intake",
    "protein",
    "fat",
    "carbs",
    "fiber",
    "sugar",
    "calories_burned",
    "net_calories",
    "distance",
    "steps",
    "weight_lb",
    "bmi",
    "body_fat_pct",
    "muscle_mass_lb",
)
INTEGER_METRICS = ("calories_intake", "calories_burned", "net_calories", "steps")
CALORIE_METRICS = ("calories_intake", "calories_burned", "net_calories")
HEADLINE_METRICS = (*CALORIE_METRICS, "weight_lb")
CHART_METRICS = (
    *HEADLINE_METRICS,
    "body_fat_pct",
    "bmi",
    "muscle_mass_lb",
    "bmr_kcal",
    "steps",
    "distance",
)
DAY_TABLE_VALUE_COLUMNS = (*TIMELINE_VALUE_COLUMNS, "fat_mass_lb")
PREVIEW_ROWS = 10


def build_mean_aggregates(metrics: Sequence[str], prefix: str = "avg_") -> list[Column]:
    """Build an aggregate expression for each metric's mean, ignoring nulls."""
    return [F.expr(f"avg({name}) AS {prefix}{name}") for name in metrics]


def compute_summary_means(
    timeline: DataFrame,
    by: Sequence[str] = SUBJECT_KEY,
    metrics: Sequence[str] = SUMMARY_METRICS,
) -> DataFrame:
    """Compute the day count and each metric's mean per group."""
    return timeline.groupBy(*by).agg(
        F.count("date").alias("day_count"), *build_mean_aggregates(metrics)
    )


def build_summary_tiles(
    summary: DataFrame, by: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Unpivot ``compute_summary_means`` output to one row per metric, with its tile's text."""
    mean = F.col("mean_value")
    is_integer = F.col("metric").isin(*INTEGER_METRICS)
    tile_text = F.when(is_integer, format_display_number(mean, 0)).otherwise(
        format_display_number(mean, 1)
    )
    return (
        summary.withColumnsRenamed({f"avg_{name}": name for name in SUMMARY_METRICS})
        .unpivot(list(by), list(SUMMARY_METRICS), "metric", "mean_value")
        .withColumn("shown", tile_text)
    )


def format_captions(
    requests: DataFrame, correlation: DataFrame, lab_summary: DataFrame
) -> DataFrame:
    """Format each request's chart captions. A caption is null if its statistic is undefined."""
    r = F.col("r")
    abnormal_rate = F.col("abnormal_rate")
    correlation_text = F.format_string(
        "Correlation coefficient: %s - %s %s correlation",
        format_display_number(r, 3),
        "strength",
        "direction",
    )
    r_squared_text = F.format_string("Trend (R²=%s)", format_display_number(r * r, 3))
    abnormal_rate_text = F.concat(format_display_number(abnormal_rate, 1), F.lit("%"))
    has_trend = r.isNotNull() & (F.col("pair_count") >= MIN_TREND_PAIRS)
    return (
        requests.join(correlation.drop("subject_id"), "request_id", "left")
        .join(lab_summary.select("request_id", abnormal_rate), "request_id", "left")
        .select(
            "request_id",
            "subject_id",
            F.when(r.isNotNull(), correlation_text).alias("correlation_text"),
            F.when(has_trend, r_squared_text).alias("r_squared_text"),
            F.when(abnormal_rate.isNotNull(), abnormal_rate_text).alias(
                "abnormal_rate_text"
            ),
        )
    )


def unpivot_metrics(
    timeline: DataFrame,
    by: Sequence[str] = SUBJECT_KEY,
    metrics: Sequence[str] = CHART_METRICS,
) -> DataFrame:
    """Unpivot to one row per day and metric, keeping null values so that charts show gaps."""
    return timeline.unpivot([*by, "date"], list(metrics), "metric", "value")


def with_metric_means(
    timeline: DataFrame, metrics: Sequence[str], by: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Return each day's metrics alongside their group means, for a chart's average line."""
    group_window = Window.partitionBy(*by)
    column_pairs = (
        (name, F.avg(name).over(group_window).alias(f"avg_{name}")) for name in metrics
    )
    return timeline.select(
        *by, "date", *(column for pair in column_pairs for column in pair)
    )


def build_day_table(timeline: DataFrame, by: Sequence[str] = SUBJECT_KEY) -> DataFrame:
    """Build the daily display table, with row numbers by date, formatted dates and fat mass."""
    row_no = F.row_number().over(Window.partitionBy(*by).orderBy("date"))
    numbered_df = with_fat_mass(timeline).withColumn("row_no", row_no)
    return numbered_df.select(
        *by, "row_no", day_text(F.col("date")).alias("date"), *DAY_TABLE_VALUE_COLUMNS
    )


def preview_day_table(
    timeline: DataFrame, by: Sequence[str] = SUBJECT_KEY, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` rows of ``build_day_table`` for each group."""
    return build_day_table(timeline, by).filter(F.col("row_no") <= num_rows)


def build_day_table_with_average(
    timeline: DataFrame, by: Sequence[str] = SUBJECT_KEY
) -> DataFrame:
    """Extend ``build_day_table`` with a final row of column means, whose date is ``AVERAGE``.

    Value columns are widened to double. Rows with a null date are not listed or counted as days,
    so a group with only such rows gets just the average row.
    """
    averages_df = (
        with_fat_mass(timeline)
        .groupBy(*by)
        .agg(
            (F.count("date") + 1).cast("int").alias("row_no"),
            F.lit("AVERAGE").alias("date"),
            *build_mean_aggregates(DAY_TABLE_VALUE_COLUMNS, prefix=""),
        )
    )
    return build_day_table(timeline.filter(F.col("date").isNotNull()), by).unionByName(
        averages_df
    )
