"""Streaming ingestion of export files and lab reports as they arrive.

These jobs are stateless. Each loaded row records its source file, and conflicts are resolved by
comparing incoming rows with the target table.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.operators import lab_insert
from healthspark.operators.lab_extract import extract_lab_records
from healthspark.operators.merge import (
    prune_to_batch_subjects,
    with_created_at,
    filter_to_batch_keys,
)
from healthspark.plans.backfill import get_days_from_latest_exports
from healthspark.plans.lab_review import REJECTED_RESULTS, UNREADABLE_REPORTS
from healthspark.plans.loads import LoadSettings
from healthspark.schemas import (
    DAY_KEY,
    EXPORT_FILES,
    LAB_RESULTS,
    LINE_KEY,
    REPORT_FILES,
    Feed,
    Table,
)
from healthspark.session import cached, run_concurrently
from healthspark.sources import exports, reports
from healthspark.sources.store import TableStore
from healthspark.streaming.jobs import Sinks, StreamJob


def build_export_stream_job(feed: Feed, time_formats: Sequence[str] = ()) -> StreamJob:
    """Build a job that upserts each day from its latest export, regardless of arrival order.

    Files that yield no rows are quarantined in ``<source>_refused``.
    """
    return StreamJob((EXPORT_FILES,), partial(_build_export_sinks, feed, time_formats))


def build_report_stream_job(settings: LoadSettings | None = None) -> StreamJob:
    """Build a job that inserts lab report results, keeping the first to arrive for each key."""
    return StreamJob(
        (REPORT_FILES,), partial(_build_report_sinks, settings or LoadSettings())
    )


def _build_export_sinks(
    feed: Feed, time_formats: Sequence[str], store: TableStore, files: DataFrame
) -> Sinks:
    table_name = feed.target.name
    _ensure_table_with_lineage(
        store, feed.target, origin=files.select(*exports.EXPORT_ORIGIN)
    )
    file_version = F.struct(*exports.EXPORT_AGE)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(exports.export_entries(batch_df, feed, time_formats)) as entries_df:
            file_sourced_df = prune_to_batch_subjects(
                store.read(table_name), batch_df
            ).filter("modified_at IS NOT NULL")
            existing_df = filter_to_batch_keys(
                file_sourced_df, entries_df.select(*DAY_KEY).distinct(), DAY_KEY
            )
            updates_df = (
                get_days_from_latest_exports(entries_df, feed)
                .join(
                    existing_df.select(*DAY_KEY, file_version.alias("stored_age")),
                    list(DAY_KEY),
                    "left",
                )
                .filter(F.isnull("stored_age") | (file_version > F.col("stored_age")))
                .drop("stored_age", "versions")
            )
            rejected_df = exports.refused_files(entries_df)
            writes = [
                partial(
                    store.upsert,
                    table_name,
                    with_created_at(updates_df, datetime.now()),
                ),
                partial(
                    _upsert_quarantine_records,
                    store,
                    f"{feed.source}_refused",
                    rejected_df,
                    EXPORT_FILES.key,
                ),
            ]
            run_concurrently(store.spark, writes)

    return {
        table_name: exports.csv_exports(files, feed).writeStream.foreachBatch(
            process_batch
        )
    }


def _build_report_sinks(
    settings: LoadSettings, store: TableStore, files: DataFrame
) -> Sinks:
    table_name = LAB_RESULTS.name
    _ensure_table_with_lineage(store, LAB_RESULTS, origin=files.select("path"))
    arrival_order = ["modified_at", *lab_insert.READING_ORDER]

    def extract_results(decoded_df: DataFrame) -> DataFrame:
        records_df = extract_lab_records(
            reports.report_pages(decoded_df), settings.report_rules
        )
        return lab_insert.normalise_results(records_df)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with (
            cached(reports.decode_reports(batch_df, settings.decoder)) as decoded_df,
            cached(extract_results(decoded_df)) as results_df,
        ):
            existing_df = store.read(table_name)
            new_df = lab_insert.new_results(
                results_df,
                prune_to_batch_subjects(existing_df, batch_df),
                arrival_order,
            )
            last_id = lab_insert.last_used_id(existing_df, store.highest_id(table_name))
            inserts_df = lab_insert.with_table_defaults(
                new_df, last_id, datetime.now(), settings.lab_name
            )
            unreadable_df = reports.unreadable_reports(decoded_df)
            rejected_df = lab_insert.rejected_results(results_df)
            writes = [
                partial(
                    store.append,
                    table_name,
                    inserts_df.select(*LAB_RESULTS.columns, "path"),
                ),
                partial(
                    _upsert_quarantine_records,
                    store,
                    UNREADABLE_REPORTS,
                    unreadable_df,
                    REPORT_FILES.key,
                ),
                partial(
                    _upsert_quarantine_records,
                    store,
                    REJECTED_RESULTS,
                    rejected_df,
                    LINE_KEY,
                ),
            ]
            run_concurrently(store.spark, writes)

    return {table_name: files.writeStream.foreachBatch(process_batch)}


def _ensure_table_with_lineage(
    store: TableStore, table: Table, origin: DataFrame
) -> None:
    """Create the table if needed and add any missing schema and lineage columns."""
    store.create(table.name, table.schema, table.key)
    store.add_columns(table.name, table.schema)
    store.add_columns(table.name, origin.schema)


def _upsert_quarantine_records(
    store: TableStore, name: str, findings: DataFrame, key: tuple[str, ...]
) -> None:
    store.create(name, findings.schema, key)
    store.upsert(name, findings.dropDuplicates(list(key)))
