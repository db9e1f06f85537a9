"""Load health exports and lab reports into tables, and compute dashboards from them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from healthspark.errors import HealthSparkError
from healthspark.operators.lab_extract import BOILERPLATE_PREFIXES, ReportRules
from healthspark.operators.lab_insert import DEFAULT_LAB_NAME
from healthspark.operators.quality import build_table_report
from healthspark.operators.sizing import limit_scan_partition_size
from healthspark.plans import maintenance
from healthspark.plans.backfill import backfill
from healthspark.plans.dashboard import publish_dashboards
from healthspark.plans.download import download_records, write_downloads, writing_tasks
from healthspark.plans.loads import LoadSettings
from healthspark.plans.refresh import SOURCES, STEPS, refresh
from healthspark.plans.republish import refresh_and_republish
from healthspark.queries.catalog import get_all_queries
from healthspark.schemas import FEEDS, STORED_TABLES
from healthspark.sources.database import JDBC_URL_KEY, get_configured_database
from healthspark.sources.inbox import REPORT_SOURCE, open_inbox
from healthspark.sources.pdf import get_pdf_decoder
from healthspark.sources.reports import text_decoder
from healthspark.sources.requests import read_requests
from healthspark.sources.store import TableStore
from healthspark.sources.tables import DataFolder
from healthspark.streaming.feeds import FEED_STREAMS
from healthspark.streaming.files import build_export_stream_job, build_report_stream_job

logger = logging.getLogger("healthspark")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_FEEDS_BY_SOURCE = {feed.source: feed for feed in FEEDS}
_LOCATION_HELP = {
    "input": "folder of <source>/subject_id=<id>/ folders, or of export_files and report_files",
    "store": "folder of the stored tables",
    "requests": "Parquet or JSON lines file of dashboard requests",
    "output": "folder to write to",
    "landing": "folder in which Parquet files land under <table>/",
    "data": "folder of <table>.parquet tables",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Master, sizing and other Spark settings come from ``spark-submit``."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.command(
            SparkSession.builder.appName("healthspark").getOrCreate(), options
        )
    except (HealthSparkError, AnalysisException) as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, options: Options) -> None:
    """Load the newest exports and all lab reports, then check quality."""
    sources = options.source or SOURCES
    steps = options.step or STEPS
    refresh(
        spark,
        options.input,
        options.store,
        options.run_time or datetime.now(),
        run_id=options.run_id,
        sources=sources,
        steps=steps,
        settings=_build_load_settings(
            options, REPORT_SOURCE in sources and "extract" in steps
        ),
        database=get_configured_database(spark) if options.into_database else None,
    )


def _republish(spark: SparkSession, options: Options) -> None:
    """Refresh the store, then replace every request's dashboard sections and download."""
    settings = _build_load_settings(options)
    requests = read_requests(spark, options.requests)
    run_time = options.run_time or datetime.now()
    refresh_and_republish(
        options.input, options.store, requests, run_time, options.output, settings
    ).show()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a daily table from all exports ever delivered, as <table>_rebuilt."""
    feed = _FEEDS_BY_SOURCE[options.source]
    files = open_inbox(spark, options.input).all_exports(feed)
    backfill(files, feed, TableStore(spark, options.store))


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current as entries or files land."""
    if options.job == REPORT_SOURCE:
        job = build_report_stream_job(_build_load_settings(options))
    elif options.job in _FEEDS_BY_SOURCE:
        job = build_export_stream_job(
            _FEEDS_BY_SOURCE[options.job], options.time_format
        )
    else:
        job = FEED_STREAMS[options.job]
    store = TableStore(spark, options.store)
    if options.every:
        job.start(options.landing, store, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(options.landing, store)


def _dashboard(spark: SparkSession, options: Options) -> None:
    """Publish every dashboard section for all requests, and show some headline figures."""
    store = TableStore(spark, options.store)
    publish_dashboards(
        store, read_requests(spark, options.requests), options.output
    ).show()


def _download(spark: SparkSession, options: Options) -> None:
    """Write one CSV file for each request, and list them in the table downloads."""
    store = TableStore(spark, options.store)
    requests = read_requests(spark, options.requests)
    records = download_records(store, requests)
    tasks = writing_tasks(store, requests)
    with limit_scan_partition_size(spark):
        write_downloads(records, options.output, tasks)


def _quality(spark: SparkSession, options: Options) -> None:
    """Report each subject's rows, date ranges and implausible calorie days."""
    store = TableStore(spark, options.store)
    _write_or_show(
        build_table_report(
            {table.name: store.read(table.name) for table in STORED_TABLES}
        ),
        options,
    )


def _show(spark: SparkSession, options: Options) -> None:
    """Read a stored table, a report in a run's folder or a published dashboard section."""
    _write_or_show(TableStore(spark, options.store).read(options.name), options)


def _import(spark: SparkSession, options: Options) -> None:
    """Fill a store from a data folder or, without one, from the configured SQL database."""
    source = (
        DataFolder(spark, options.data)
        if options.data
        else get_configured_database(spark)
    )
    maintenance.import_tables(source, TableStore(spark, options.store), STORED_TABLES)


def _publish(spark: SparkSession, options: Options) -> None:
    """Bring the four tables in the configured SQL database in line with the store."""
    store = TableStore(spark, options.store)
    database = get_configured_database(spark)
    for table in STORED_TABLES:
        database.publish(table.name, store.read(table.name).select(table.columns))


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite each table as one sorted batch, and print the folders that are no longer needed."""
    store = TableStore(spark, options.store)
    for name in store.names():
        store.compact(name)
    for folder in store.superseded():
        print(folder)


def _query(spark: SparkSession, options: Options) -> None:
    """Run one of the ready-made queries on a data folder."""
    _write_or_show(get_all_queries()[options.name](spark, options.data), options)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=60)


def _build_load_settings(options: Options, reads_reports: bool = True) -> LoadSettings:
    prefixes = (*BOILERPLATE_PREFIXES, *options.skip_prefix)
    return LoadSettings(
        decoder=(
            get_pdf_decoder()
            if reads_reports and options.reports == "pdf"
            else text_decoder
        ),
        report_rules=ReportRules(boilerplate_prefixes=prefixes, strict=options.strict),
        lab_name=options.lab_name,
        time_formats=options.time_format,
        reports_since=getattr(options, "reports_since", None),
    )


def _build_parser() -> argparse.ArgumentParser:
    epilog = f"The SQL database is named by the Spark setting {JDBC_URL_KEY}."
    parser = argparse.ArgumentParser("healthspark", description=__doc__, epilog=epilog)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *locations: str, **settings) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        options = commands.add_parser(
            name, help=summary, description=summary, **settings
        )
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return options

    options = add(_refresh, "input", "store")
    options.add_argument(
        "--source", action="append", choices=SOURCES, help="default: all"
    )
    options.add_argument("--step", action="append", choices=STEPS, help="default: all")
    options.add_argument(
        "--run-id", help="names the run; an earlier id resumes that run"
    )
    options.add_argument(
        "--into-database",
        action="store_true",
        help="load the SQL database instead of the store",
    )
    for options in (options, add(_republish, "input", "store", "requests", "output")):
        options.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now"
        )
        options.add_argument(
            "--reports-since",
            type=datetime.fromisoformat,
            help="skip older reports (UTC)",
        )
        _add_file_options(options)

    add(_backfill, "input", "store").add_argument("source", choices=_FEEDS_BY_SOURCE)

    options = add(_stream, "landing", "store")
    options.add_argument("job", choices=[*FEED_STREAMS, *SOURCES])
    options.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )
    _add_file_options(options)

    add(_dashboard, "store", "requests", "output")
    add(_download, "store", "requests", "output")
    add(_import, "store").add_argument("--data", help=_LOCATION_HELP["data"])
    add(_publish, "store")
    add(_compact, "store")

    queries = get_all_queries()
    listing = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    query = add(
        _query, "data", epilog=listing, formatter_class=argparse.RawTextHelpFormatter
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    show = add(_show, "store")
    show.add_argument("name")
    for options in (query, show, add(_quality, "store")):
        options.add_argument(
            "--output", help="new Parquet folder; default: show the first rows"
        )
    return parser


def _add_file_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further spelling of times in exports, such as 'yyyy-MM-dd HH:mm'",
    )
    group = options.add_argument_group("lab reports")
    group.add_argument(
        "--reports", choices=["pdf", "text"], default="pdf", help="what they hold"
    )
    group.add_argument(
        "--strict", action="store_true", help="use the strict extraction rules"
    )
    group.add_argument(
        "--lab-name", default=DEFAULT_LAB_NAME, help="stored with each new result"
    )
    group.add_argument(
        "--skip-prefix",
        action="append",
        default=[],
        help="also skip lines that start like this",
    )
