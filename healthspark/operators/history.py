"""Per-subject time series operations: rolling and periodic aggregates, streaks and as-of joins.

As-of joins use a window over a union of the inputs, and range joins match on time buckets.
Both avoid a quadratic join of every row with every earlier row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from healthspark.functions.numbers import total
from healthspark.operators.rows import union_all, union_with_label
from healthspark.operators.summaries import build_mean_aggregates
from healthspark.schemas import DAY_KEY, LAB_KEY
from healthspark.sources.tables import DailyTables

ROLLING_WINDOW_DAYS = (7, 30, 90)
CONTEXT_DAYS = 30
LIFESTYLE_METRICS = (
    "calories",
    "sugar",
    "saturated_fat",
    "steps",
    "bmi",
    "body_fat_pct",
)
VISIT_KEY = ("subject_id", "test_date")


def compute_rolling_summary(
    timeline: DataFrame, lengths: Sequence[int] = ROLLING_WINDOW_DAYS
) -> DataFrame:
    """Compute day counts and means over each date and the N days before it, for N in ``lengths``."""
    metrics = {
        "intake": "calories_intake",
        "net": "net_calories",
        "weight": "weight_lb",
    }
    aggregates = {}
    for length in lengths:
        window = _subject_day_window().rangeBetween(-length, 0)
        aggregates[f"days_{length}"] = F.count("*").over(window)
        for label, name in metrics.items():
            aggregates[f"avg_{label}_{length}"] = F.avg(name).over(window)
    return (
        _with_day_number(timeline).withColumns(aggregates).select(*DAY_KEY, *aggregates)
    )


def compute_period_summaries(timeline: DataFrame) -> DataFrame:
    """Compute means, totals and weight change per subject by ``week``, ``month`` and ``all`` time."""
    periods = F.create_map(
        *(F.lit("week"), F.trunc("date", "week")),
        *(F.lit("month"), F.trunc("date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    weigh_in_date = F.when(F.col("weight_lb").isNotNull(), F.col("date"))
    weight_delta = F.max_by("weight_lb", weigh_in_date) - F.min_by(
        "weight_lb", weigh_in_date
    )
    return (
        timeline.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("subject_id", "grain", "period")
        .agg(
            F.coalesce("period", F.min("date")).alias("period_start"),
            F.count("*").alias("day_count"),
            *build_mean_aggregates(["calories_intake", "net_calories", "weight_lb"]),
            total("steps").alias("total_steps"),
            total("distance").alias("total_distance"),
            F.when(F.count("weight_lb") > 1, weight_delta).alias("weight_delta"),
        )
        .drop("period")
    )


def compute_energy_balance_intervals(timeline: DataFrame) -> DataFrame:
    """Sum calories consumed and burned from one weigh-in date (exclusive) to the next (inclusive)."""
    date_window = Window.partitionBy("subject_id").orderBy("date")
    preceding_days = date_window.rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        timeline.withColumn("interval_no", F.count("weight_lb").over(preceding_days))
        .groupBy("subject_id", "interval_no")
        .agg(
            F.max("date").alias("date"),
            F.max("weight_lb").alias("weight_lb"),
            F.count("calories_intake").alias("logged_days"),
            total("calories_intake").alias("total_intake"),
            total("calories_burned").alias("total_burned"),
        )
        .filter(F.col("weight_lb").isNotNull())
    )
    previous_date = F.lag("date").over(date_window)
    return intervals.select(
        *DAY_KEY,
        previous_date.alias("previous_date"),
        F.datediff("date", previous_date).alias("gap_days"),
        (F.col("weight_lb") - F.lag("weight_lb").over(date_window)).alias(
            "weight_change"
        ),
        "logged_days",
        "total_intake",
        "total_burned",
        (F.col("total_intake") - F.col("total_burned")).alias("total_net"),
    ).filter(F.col("previous_date").isNotNull())


def compare_intake_to_bmr(nutrition: DataFrame, body: DataFrame) -> DataFrame:
    """Compare each day's intake with the latest basal metabolic rate (BMR) as of that day."""
    intakes = nutrition.select(*DAY_KEY, "calories").dropna()
    bmr_readings = body.select(*DAY_KEY, "bmr_kcal").dropna()
    bmr_date, bmr_kcal = _last_non_null("bmr_kcal")
    surplus = F.col("calories").cast("bigint") - F.col("bmr_kcal")
    return (
        _with_day_number(union_all([intakes, bmr_readings]))
        .select(
            *DAY_KEY, "calories", bmr_date.alias("bmr_date"), bmr_kcal.alias("bmr_kcal")
        )
        .filter(F.col("calories").isNotNull())
        .withColumns({"surplus": surplus, "below_bmr": surplus < 0})
    )


def logging_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute coverage, streaks of consecutive days and the longest gap per subject and table."""
    group_key = ["subject_id", "table_name"]
    days = union_with_label(
        {name: df.select(*DAY_KEY) for name, df in tables.items()}, "table_name"
    )
    date_window = Window.partitionBy(*group_key).orderBy("date")
    streaks = (
        days.withColumns(
            {
                "streak": F.unix_date("date") - F.row_number().over(date_window),
                "gap": F.datediff("date", F.lag("date").over(date_window)) - 1,
            }
        )
        .groupBy(*group_key, "streak")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.count("*").alias("days"),
            F.max("gap").alias("gap_before"),
        )
    )
    longest_then_earliest = F.struct(-F.col("days"), "start")
    return streaks.groupBy(*group_key).agg(
        F.sum("days").alias("logged_days"),
        (F.sum("days") / (F.datediff(F.max("end"), F.min("start")) + 1)).alias(
            "coverage"
        ),
        F.count("*").alias("streak_count"),
        F.max("days").cast("int").alias("longest_streak"),
        F.min_by("start", longest_then_earliest).alias("longest_streak_start"),
        F.coalesce(F.max("gap_before"), F.lit(0)).alias("longest_gap"),
    )


def aggregate_lab_visits(labs: DataFrame) -> DataFrame:
    """Return one row per subject and test date, flagging whether any result was abnormal."""
    return labs.groupBy(*VISIT_KEY).agg(
        (F.count_if("is_abnormal") > 0).alias("had_abnormal")
    )


def with_lifestyle_averages(
    visits: DataFrame, daily: DailyTables, days: int
) -> DataFrame:
    """Add lifestyle averages over the ``days`` days before each visit, excluding the test date.

    The range join uses time buckets of that length, so each lookback window spans at most two.
    """

    def time_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / days)

    visit_bucket = time_bucket("test_date")
    bucketed_visits = visits.withColumn(
        "block", F.explode(F.array(visit_bucket - 1, visit_bucket))
    )
    nutrition = daily.nutrition.withColumn("is_nutrition_day", F.lit(True))
    daily_metrics = union_all([nutrition, daily.activity, daily.body]).select(
        F.col("subject_id").alias("logged_by"),
        "date",
        "is_nutrition_day",
        *LIFESTYLE_METRICS,
    )
    join_condition = [
        F.col("subject_id") == F.col("logged_by"),
        F.col("block") == time_bucket("date"),
        F.datediff("test_date", "date").between(1, days),
    ]
    return (
        bucketed_visits.join(daily_metrics, join_condition, "left")
        .groupBy(*visits.columns)
        .agg(
            F.count("is_nutrition_day").alias("nutrition_days"),
            *build_mean_aggregates(LIFESTYLE_METRICS),
        )
    )


def build_lab_lifestyle_context(
    labs: DataFrame, daily: DailyTables, days: int = CONTEXT_DAYS
) -> DataFrame:
    """Enrich each numeric result with its previous value, recent diet and steps, and latest weight."""
    numeric_results = labs.filter(F.col("result_value").isNotNull())
    visits = aggregate_lab_visits(numeric_results).withColumn(
        "date", F.col("test_date")
    )
    weights = daily.body.select(*DAY_KEY, "weight_lb").dropna()
    weight_date, weight = _last_non_null("weight_lb")
    visits_with_weight = (
        _with_day_number(union_all([visits, weights]))
        .select(*VISIT_KEY, weight_date.alias("weight_date"), weight.alias("weight_lb"))
        .filter(F.col("test_date").isNotNull())
    )
    test_window = Window.partitionBy("subject_id", "test_name").orderBy("test_date")
    return (
        numeric_results.withColumn(
            "previous_value", F.lag("result_value").over(test_window)
        )
        .join(with_lifestyle_averages(visits_with_weight, daily, days), list(VISIT_KEY))
        .select(
            *LAB_KEY,
            "result_value",
            "previous_value",
            "nutrition_days",
            *(
                f"avg_{name}"
                for name in ("calories", "sugar", "saturated_fat", "steps")
            ),
            "weight_date",
            "weight_lb",
        )
    )


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", F.unix_date("date"))


def _subject_day_window() -> WindowSpec:
    return Window.partitionBy("subject_id").orderBy("day_number")


def _last_non_null(name: str) -> tuple[Column, Column]:
    """Return the date and value of a column's latest non-null entry as of each row's date."""
    value_date = F.when(F.col(name).isNotNull(), F.col("date"))
    return F.max(value_date).over(_subject_day_window()), F.last(
        name, ignorenulls=True
    ).over(_subject_day_window())
