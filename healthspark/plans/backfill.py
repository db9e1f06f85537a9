"""Backfill a daily table from all historical exports rather than only the latest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.operators.entries import with_parsed_time
from healthspark.operators.rows import last_per_key, union_with_label
from healthspark.schemas import DAY_KEY, EXPORT_KEY, FEEDS, Feed
from healthspark.session import cached
from healthspark.sources import exports
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DailyTables


def get_days_from_latest_exports(entries: DataFrame, feed: Feed) -> DataFrame:
    """Return each day's row from the latest export containing it, with a ``versions`` count.

    Exports overlap, so each is aggregated separately to avoid double counting.
    """
    days_per_file = exports.file_days(entries, feed)
    return last_per_key(
        days_per_file, DAY_KEY, exports.EXPORT_AGE, F.count("*").alias("versions")
    )


def missed_days(files: DataFrame, daily: DailyTables) -> DataFrame:
    """Return the count and date range of days that only a backfill would add, per folder.

    These days appear in a loadable older export, but are neither stored nor present in a loadable
    latest export.
    """
    files = exports.csv_exports(files, *FEEDS)
    records = with_parsed_time(exports.export_cells(files, FEEDS, ["time_text"]))
    export_order = F.struct(*exports.EXPORT_AGE)
    folder_day_key = [*exports.FOLDER_KEY, "date"]
    stored_days = union_with_label(
        {feed.source: df for feed, df in zip(FEEDS, daily)}, "source"
    )
    latest_exports = files.groupBy(*exports.FOLDER_KEY).agg(
        F.max(export_order).alias("newest_file")
    )
    return (
        records.filter(exports.is_loadable())
        .groupBy(*folder_day_key)
        .agg(F.max(export_order).alias("last_file_with_day"))
        .join(stored_days, folder_day_key, "left_anti")
        .join(latest_exports, list(exports.FOLDER_KEY))
        .filter(F.col("last_file_with_day") < F.col("newest_file"))
        .groupBy(*exports.FOLDER_KEY)
        .agg(
            F.count("*").alias("missed_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def backfill(files: DataFrame, feed: Feed, store: TableStore) -> DataFrame:
    """Rebuild and return the daily table as if every export had been loaded in order.

    The result is written to ``<table>_rebuilt``. Files that yield no usable rows are recorded in
    ``<source>_refused``.
    """
    rebuilt_table_name = f"{feed.target.name}_rebuilt"
    with cached(
        exports.export_entries(exports.csv_exports(files, feed), feed)
    ) as entries:
        store.replace(
            f"{feed.source}_refused", exports.refused_files(entries), EXPORT_KEY
        )
        return store.replace(
            rebuilt_table_name, get_days_from_latest_exports(entries, feed), DAY_KEY
        )
