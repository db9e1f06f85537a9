"""Timezone-naive timestamp helpers. Results do not depend on the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_MINUTE_SECOND = r":[0-5]\d:[0-5]\d"
_ISO_PATTERN = rf"\A{_YEAR}-\d\d-\d\d(?:[ Tt]\d\d{_MINUTE_SECOND})?\z"
_SLASH_DATE_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
_MONTH_NAME_PATTERN = (
    rf"(?i)\A[a-z]+ \d\d?, {_YEAR} (?:0?[1-9]|1[0-2]){_MINUTE_SECOND} [ap]m\z"
)


def parse_time(text: Column, more_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in any of the formats that trackers export.

    Supports ``2025-03-01``, ``2025-03-01 18:05:00`` (or with ``T``), ``3/1/2025`` and
    ``March 1, 2025 6:05:00 PM``, case-insensitively. Other text and invalid dates return null.
    A regex check selects the parser, because each failed parse costs a JVM exception.

    If no built-in format parses the text, ``more_formats`` are tried in order. These are Spark
    datetime patterns without a time zone, such as ``yyyy-MM-dd HH:mm``.
    """
    text = F.trim(text)
    iso_text = F.replace(text, F.lit("t"), F.lit("T"))
    year_first = F.regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2")
    parsed = (
        F.when(text.rlike(_ISO_PATTERN), iso_text.try_cast("timestamp_ntz"))
        .when(text.rlike(_SLASH_DATE_PATTERN), year_first.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_MONTH_NAME_PATTERN),
            _parse_by_pattern(text, "MMMM d, yyyy h:mm:ss a"),
        )
    )
    return F.coalesce(
        parsed, *(_parse_by_pattern(text, pattern) for pattern in more_formats)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_text(day: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return day.cast("date").cast("string")


def _parse_by_pattern(text: Column, pattern: str) -> Column:
    # Spark's only pattern parser that returns null on failure produces timezone-aware timestamps.
    # Parsing as UTC preserves times that fall in a daylight saving gap of the session time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "SECOND", F.unix_seconds(instant), timestamp_ntz_literal(datetime(1970, 1, 1))
    )
