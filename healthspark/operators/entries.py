"""Clean raw meals, workouts and weigh-ins from feeds and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.functions.numbers import finite_or_null, parse_number
from healthspark.functions.timestamps import parse_time
from healthspark.operators.rows import prevent_filter_pushdown
from healthspark.schemas import Feed, require_columns


def with_parsed_time(entries: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Add ``parsed_at`` and its ``date``; both are null where ``time_text`` is invalid."""
    parsed = entries.withColumn(
        "parsed_at", parse_time(F.col("time_text"), time_formats)
    )
    return prevent_filter_pushdown(parsed, "parsed_at").withColumn(
        "date", F.to_date("parsed_at")
    )


def cast_numeric_columns(entries: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's numeric columns from string or double to finite doubles or null."""
    dtypes = dict(require_columns(entries, feed.amounts).dtypes)
    string_columns = [name for name in feed.amounts if dtypes[name] == "string"]
    # Parse all string columns in one transform: a parser per column would exceed the JIT size limit.
    parsed_numbers = F.transform(
        F.array(*string_columns).cast("array<string>"), parse_number
    )
    numeric_exprs = {
        name: finite_or_null(
            F.get("_numbers", string_columns.index(name))
            if name in string_columns
            else F.col(name)
        )
        for name in feed.amounts
    }
    return (
        entries.withColumn("_numbers", parsed_numbers)
        .withColumns(numeric_exprs)
        .drop("_numbers")
    )


def drop_invalid_dates(entries: DataFrame) -> DataFrame:
    """Drop the rows whose timestamp failed to parse."""
    return entries.filter(F.col("parsed_at").isNotNull())


def clean_entries(entries: DataFrame, feed: Feed) -> DataFrame:
    """Add ``parsed_at`` and ``date``, drop rows with invalid dates and cast the numeric columns."""
    return cast_numeric_columns(drop_invalid_dates(with_parsed_time(entries)), feed)
