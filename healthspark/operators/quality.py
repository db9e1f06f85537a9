"""Data profiling and quality checks. Findings are warnings and never fail a load."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.health import BODY_BOUNDS, CALORIE_BOUNDS, Bounds
from healthspark.functions.lab_text import ABNORMAL_FLAGS
from healthspark.functions.numbers import null_to_zero
from healthspark.functions.text import null_to_empty
from healthspark.operators.daily import get_latest_daily_weigh_ins
from healthspark.operators.rows import union_all, union_with_label
from healthspark.operators.skew import add_row_numbers
from healthspark.schemas import (
    DAY_KEY,
    LAB_RESULTS,
    NUTRITION_DAILY,
    REPORT_KEY,
    SUBJECT_KEY,
)

POUNDS_PER_KILOGRAM = 2.20462


def profile_feeds(parsed_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Profile row counts, duplicates, invalid dates and date range per source and subject.

    ``parsed_feeds`` maps each source to its entries, including the parsed ``date``. ``is_empty``
    flags subjects that have no rows left after invalid dates are dropped.
    """
    projected_feeds = {
        name: df.select(*DAY_KEY, "entry_id") for name, df in parsed_feeds.items()
    }
    row_count = F.count("*")
    valid_count = F.count("date")
    return (
        union_with_label(projected_feeds, "source")
        .groupBy("source", "subject_id")
        .agg(
            row_count.alias("total_rows"),
            (row_count - F.count_distinct("entry_id")).alias("repeated_rows"),
            (row_count - valid_count).alias("invalid_dates"),
            valid_count.alias("valid_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            (valid_count == 0).alias("is_empty"),
        )
    )


def profile_load(
    records: DataFrame, date_column: str, label_column: str | None
) -> DataFrame:
    """Profile a load's extracted records per subject and label.

    Each subject also gets a total row with the label ``''``. The weight range and lab counts are
    null if the records lack the corresponding columns.
    """

    def aggregate_if_present(name: str, aggregate: Column, data_type: str) -> Column:
        return (aggregate if name in records.columns else F.lit(None)).cast(data_type)

    labels = F.array(
        F.lit(""), *([F.nullif(label_column, F.lit(""))] if label_column else [])
    )
    return (
        records.withColumn("label", F.explode(labels))
        .filter(F.col("label").isNotNull())
        .groupBy("subject_id", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            aggregate_if_present("weight_lb", F.min("weight_lb"), "double").alias(
                "min_weight_lb"
            ),
            aggregate_if_present("weight_lb", F.max("weight_lb"), "double").alias(
                "max_weight_lb"
            ),
            aggregate_if_present(
                "test_name", F.count_distinct("test_name"), "long"
            ).alias("distinct_tests"),
            aggregate_if_present(
                "is_abnormal", F.count_if("is_abnormal"), "long"
            ).alias("abnormal_count"),
        )
    )


def compute_weight_ranges(weigh_ins: DataFrame) -> DataFrame:
    """Return each subject's minimum and maximum weight among the weigh-ins a load would keep."""
    return (
        get_latest_daily_weigh_ins(weigh_ins, measurements=["weight_lb"])
        .groupBy("subject_id")
        .agg(
            F.min("weight_lb").alias("min_weight_lb"),
            F.max("weight_lb").alias("max_weight_lb"),
        )
    )


def count_labels(entries: DataFrame, by: Sequence[str] = SUBJECT_KEY) -> DataFrame:
    """Count and rank the ``label`` values in each group; ``place`` 1 is the most frequent."""
    labelled_entries = entries.filter(F.col("label").isNotNull())
    counts = labelled_entries.groupBy(*by, "label").agg(F.count("*").alias("row_count"))
    return add_row_numbers(counts, by, [F.desc("row_count"), "label"], "place")


def find_body_outliers(
    daily_df: DataFrame, bounds: Mapping[str, Bounds] = BODY_BOUNDS
) -> DataFrame:
    """Return one row for each daily measurement outside its plausible range."""
    checks = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).alias("value"),
            metric_bounds.side(F.col(name)).alias("side"),
        )
        for name, metric_bounds in bounds.items()
    ]
    return daily_df.select(*DAY_KEY, F.inline(F.array(*checks))).filter(
        F.col("side").isNotNull()
    )


def find_kilogram_weigh_ins(daily_df: DataFrame, tolerance: float = 0.15) -> DataFrame:
    """Find days whose weight is close to the subject's median once converted from kilograms."""
    median_lb = F.median("weight_lb").over(Window.partitionBy("subject_id"))
    converted_lb = F.col("weight_lb") * POUNDS_PER_KILOGRAM
    return daily_df.select(
        *DAY_KEY,
        "weight_lb",
        median_lb.alias("median_lb"),
        converted_lb.alias("converted_lb"),
    ).filter(
        F.abs(F.col("converted_lb") - F.col("median_lb"))
        < tolerance * F.col("median_lb")
    )


def calorie_anomalies(
    nutrition: DataFrame, bounds: Bounds = CALORIE_BOUNDS
) -> DataFrame:
    """Return days with implausible intake, with each subject's anomaly and total day counts."""
    subject_window = Window.partitionBy("subject_id")
    return (
        nutrition.select(*DAY_KEY, "calories", "meal_count")
        .withColumn("side", bounds.side(F.col("calories")))
        .withColumns(
            {
                "subject_anomalies": F.count("side").over(subject_window),
                "subject_days": F.count("*").over(subject_window),
            }
        )
        .filter(F.col("side").isNotNull())
    )


def build_table_report(
    tables: Mapping[str, DataFrame],
    extra_subjects: DataFrame | None = None,
    bounds: Bounds = CALORIE_BOUNDS,
) -> DataFrame:
    """Report the row count, date range and calorie anomaly count per subject and stored table.

    A subject found in any table, or in ``extra_subjects``, gets a row for every table, so a
    source that never delivered data shows a count of 0.
    """
    dfs, table_stats = [], []
    for name, df in tables.items():
        date = F.col("test_date" if name == LAB_RESULTS.name else "date").alias(name)
        is_nutrition = name == NUTRITION_DAILY.name
        dfs.append(
            df.select("subject_id", date, *(["calories"] if is_nutrition else []))
        )
        anomaly_count = (
            F.count(bounds.side(F.col("calories"))) if is_nutrition else F.lit(None)
        )
        table_stats.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.count(name).alias("total_rows"),
                F.min(name).alias("earliest_date"),
                F.max(name).alias("latest_date"),
                anomaly_count.cast("bigint").alias("calorie_anomalies"),
            )
        )
    if extra_subjects is not None:
        dfs.append(extra_subjects.select("subject_id"))
    subject_stats = (
        union_all(dfs).groupBy("subject_id").agg(F.array(*table_stats).alias("tables"))
    )
    return subject_stats.select("subject_id", F.inline_outer("tables"))


def summarize_report_scan(decoded_reports: DataFrame, results: DataFrame) -> DataFrame:
    """Return the read status and number of extracted ``results`` for each decoded report."""
    file_numbers = add_row_numbers(
        decoded_reports.select(*REPORT_KEY), ["subject_id"], ["path"], "file_no"
    )
    result_counts = results.groupBy(*REPORT_KEY).agg(F.count("*").alias("result_count"))
    status = (
        F.when(F.col("error").isNotNull(), "unreadable")
        .when(F.col("result_count") > 0, "ok")
        .otherwise("no_results")
    )
    page_count = null_to_zero(F.array_size(F.array_remove("pages", "")))
    return (
        decoded_reports.select(
            *REPORT_KEY, "byte_count", "error", page_count.alias("page_count")
        )
        .join(file_numbers, list(REPORT_KEY))
        .join(result_counts, list(REPORT_KEY), "left")
        .select(
            *REPORT_KEY,
            "file_no",
            "byte_count",
            status.alias("status"),
            "page_count",
            null_to_zero("result_count").alias("result_count"),
        )
    )


def profile_labs(records: DataFrame) -> DataFrame:
    """Profile the counts, date range and panels of each subject's extracted lab results."""
    panels = F.sort_array(F.collect_set("panel_name"))
    return records.groupBy("subject_id").agg(
        F.count("*").alias("result_count"),
        F.count_if("is_abnormal").alias("abnormal_count"),
        F.count_distinct("path").alias("report_count"),
        F.min("test_date").alias("first_date"),
        F.max("test_date").alias("last_date"),
        F.count_distinct("test_name").alias("distinct_tests"),
        F.size(panels).cast("bigint").alias("distinct_panels"),
        panels.alias("panels"),
    )


def audit_lab_flags(labs: DataFrame) -> DataFrame:
    """Count how often the reported flag agrees with the reference range, per lab and test."""
    value = F.col("result_value")
    low = F.col("reference_range_low")
    high = F.col("reference_range_high")
    is_checkable = value.isNotNull() & (F.coalesce(low, high) <= F.coalesce(high, low))
    expected_flag = F.when(value > high, "H").when(value < low, "L")
    reported_flag = F.when(
        F.col("result_flag").isin(*ABNORMAL_FLAGS), F.col("result_flag")
    )
    outcomes = {
        "agreed": expected_flag.eqNullSafe(reported_flag),
        "unflagged": expected_flag.isNotNull() & reported_flag.isNull(),
        "overflagged": expected_flag.isNull() & reported_flag.isNotNull(),
        "opposite": expected_flag != reported_flag,
    }
    return labs.groupBy(null_to_empty("lab_name").alias("lab_name"), "test_name").agg(
        F.count("*").alias("result_count"),
        F.count_if(is_checkable).alias("checked"),
        *(
            F.count_if(is_checkable & condition).alias(name)
            for name, condition in outcomes.items()
        ),
    )
