"""Resolve the date window of each dashboard request and select the rows within it."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthspark.functions.numbers import null_to_zero
from healthspark.operators.sizing import (
    prefilter_if_broadcastable,
    repartition_if_large,
    estimate_tasks_for_tables,
)
from healthspark.operators.skew import KeySalter
from healthspark.operators.timeline import (
    TIMELINE_VALUE_COLUMNS,
    merge_rows_by_date,
    union_daily_tables,
)
from healthspark.schemas import SUBJECT_KEY
from healthspark.sources.tables import DailyTables

# Lookback in days from the latest timeline date for each preset. ALL_TIME covers the full range.
PRESET_DAYS = {"Last 7 Days": 7, "Last 30 Days": 30, "Last 90 Days": 90}
ALL_TIME = "All Time"

REQUESTS_PER_SHARD = 64
SHARD_KEY = ("subject_id", "shard")
# Identifies a request. Grouping on all three columns reuses the partitioning of the join.
VIEW_KEY = ("request_id", *SHARD_KEY)
# Identifies a date window and the requests within one shard that share it.
WINDOW_KEY = (*SHARD_KEY, "window_start", "window_end", "request_ids")
# The date range and day count of a subject's full timeline, used to resolve request windows.
SPAN_COLUMNS = ("first_date", "last_date", "timeline_days")


class RequestViews:
    """Joins a batch of dashboard requests to their subjects' data.

    A hot subject's requests are salted into shards, and its rows are replicated to each shard.
    Every input is shuffled once, by subject and shard; joins, windows and aggregations on
    ``VIEW_KEY`` or ``WINDOW_KEY`` then need no further shuffle.

    If ``window_days(keep_empty=True, with_span=True)`` has already been computed for the same
    requests, tables and shard size, pass it as ``precomputed_days`` so that ``windows`` does not
    read the daily tables.
    """

    def __init__(
        self,
        requests: DataFrame,
        daily: DailyTables,
        requests_per_shard: int = REQUESTS_PER_SHARD,
        precomputed_days: DataFrame | None = None,
    ):
        self.requests = requests
        self._days = precomputed_days
        self._shards = KeySalter(requests, SUBJECT_KEY, requests_per_shard)
        self._stacked = self.replicate(union_daily_tables(daily))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate rows to every shard of their subject.

        If the requests are small enough to broadcast, subjects without a request are dropped.
        """
        return self._shards.replicate(
            prefilter_if_broadcastable(df, self.requests, SUBJECT_KEY)
        )

    @cached_property
    def windows(self) -> DataFrame:
        """Every request with its ``window_start`` and ``window_end``.

        Both are null if the subject has no timeline. ``timeline_days`` counts all the subject's
        dates, and ``day_count`` counts those in the window.
        """
        requests = self._shards.split(self.requests, "request_id")
        dates_in_window = F.filter("dates", _is_in_window)
        return (
            requests.join(self._spans().hint("merge"), list(SHARD_KEY), "left")
            .withColumns(_build_window_bounds())
            .select(
                *VIEW_KEY,
                "window_start",
                "window_end",
                null_to_zero("timeline_days").cast("bigint").alias("timeline_days"),
                null_to_zero(F.array_size(dates_in_window))
                .cast("bigint")
                .alias("day_count"),
                "panels",
                "tests",
            )
        )

    def window_days(
        self, keep_empty: bool = False, with_span: bool = False
    ) -> DataFrame:
        """Return the timeline rows of each distinct window, keyed by ``WINDOW_KEY``.

        The daily tables are read once. ``keep_empty`` adds at most one null placeholder row per
        window, and always adds one for an empty window. ``with_span`` adds ``SPAN_COLUMNS`` to
        every row. Use ``explode_by_request`` to expand the result per request.
        """
        is_preset = F.col("preset").isin(ALL_TIME, *PRESET_DAYS)
        custom_dates = {
            name: F.when(~is_preset, F.col(name)) for name in ("start_date", "end_date")
        }
        requests = self._shards.split(self.requests, "request_id").withColumns(
            custom_dates
        )
        tasks = estimate_tasks_for_tables(self._stacked)
        request_groups = (
            repartition_if_large(requests.repartition(*SHARD_KEY), SHARD_KEY, tasks)
            .groupBy(*SHARD_KEY, "preset", *custom_dates)
            .agg(F.sort_array(F.collect_list("request_id")).alias("request_ids"))
        )
        shard_window = Window.partitionBy(*SHARD_KEY)
        timeline = merge_rows_by_date(self._stacked, SHARD_KEY, tasks).withColumns(
            {
                "first_date": F.min("date").over(shard_window),
                "last_date": F.max("date").over(shard_window),
                "timeline_days": F.count("date").over(shard_window),
            }
        )
        days_df = request_groups.join(
            timeline.hint("merge"), list(SHARD_KEY)
        ).withColumns(_build_window_bounds())
        days_df = days_df.withColumn("is_inside", _is_in_window(F.col("date")))
        window_columns = (*WINDOW_KEY, *SPAN_COLUMNS) if with_span else WINDOW_KEY
        value_columns = ("date", *TIMELINE_VALUE_COLUMNS)
        if not keep_empty:
            return days_df.filter("is_inside").select(*window_columns, *value_columns)
        masked_values = (
            f"if(is_inside, {name}, NULL) AS {name}" for name in value_columns
        )
        return days_df.filter("is_inside OR date = first_date").selectExpr(
            *window_columns, *masked_values
        )

    def within_windows(
        self,
        replicated_df: DataFrame,
        date_column: str,
        windows: DataFrame | None = None,
    ) -> DataFrame:
        """Join each request that has a window to the replicated rows dated within it.

        Pass previously published ``windows`` for the same requests to avoid recomputing them.
        """
        windows = (
            self.windows
            if windows is None
            else self._shards.split(windows, "request_id")
        )
        renamed_df = replicated_df.withColumnsRenamed(
            {"subject_id": "_subject", "shard": "_shard"}
        )
        join_conditions = [
            F.col("subject_id") == F.col("_subject"),
            F.col("shard") == F.col("_shard"),
            _is_in_window(F.col(date_column)),
        ]
        # Use a sort-merge join: a broadcast join would expand a hot subject's shards in one task.
        windows = windows.filter(F.col("window_end").isNotNull())
        return windows.join(renamed_df.hint("merge"), join_conditions).drop(
            "_subject", "_shard"
        )

    def _spans(self) -> DataFrame:
        """Return each shard's ``SPAN_COLUMNS`` and timeline ``dates`` covering all its windows."""
        dates = F.collect_set("date").alias("dates")
        if self._days is not None:
            return self._days.groupBy(*SHARD_KEY, *SPAN_COLUMNS).agg(dates)
        return (
            self._stacked.groupBy(*SHARD_KEY)
            .agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                dates,
            )
            .withColumn("timeline_days", F.array_size("dates"))
        )


def explode_by_request(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode window rows per request, dropping ``WINDOW_KEY`` columns not in ``keep_columns``."""
    value_columns = [name for name in df.columns if name not in WINDOW_KEY]
    return df.select(
        F.explode("request_ids").alias("request_id"), *keep_columns, *value_columns
    )


def _build_window_bounds() -> dict[str, Column]:
    preset = F.col("preset")
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    start = F.when(last_date.isNull(), None).when(preset == ALL_TIME, first_date)
    for name, lookback_days in PRESET_DAYS.items():
        start = start.when(preset == name, F.date_sub(last_date, lookback_days))
    ends_at_last_date = last_date.isNull() | preset.isin(ALL_TIME, *PRESET_DAYS)
    return {
        "window_start": start.otherwise(F.coalesce("start_date", first_date)),
        "window_end": F.when(ends_at_last_date, last_date).otherwise(
            F.coalesce("end_date", last_date)
        ),
    }


def _is_in_window(date: Column) -> Column:
    return date.between(F.col("window_start"), F.col("window_end"))
