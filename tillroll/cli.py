"""The ``tillroll`` CLI: load source files, write reports, and run streaming or built-in jobs."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

import tillroll
from tillroll.config import ORDERS_TABLE, LoadConfig, ReadingRules, ReportConfig
from tillroll.errors import StageError
from tillroll.functions.dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST
from tillroll.functions.text import NULL_MARKERS
from tillroll.jobs import load, reporting
from tillroll.jobs.scripts import run_script
from tillroll.jobs.stages import stage
from tillroll.plans.catalogue import discover_jobs
from tillroll.session import build_session
from tillroll.sources.archives import list_archives
from tillroll.sources.database import CONNECTION_VARIABLE, configured_database
from tillroll.sources.exports import read_uniform_csv
from tillroll.sources.tables import SCHEMAS
from tillroll.streaming.base import read_inbox
from tillroll.streaming.boards import CustomerMetrics, DailySales, ProductBoard
from tillroll.streaming.changes import ChangeMerger, RedeliveryFilter
from tillroll.streaming.ingest import ExportLoader, QualityMonitor
from tillroll.workspace import materialise_as_parquet

log = logging.getLogger(__name__)

_STREAMS = {
    "exports": ExportLoader,
    "quality": QualityMonitor,
    "change-log": RedeliveryFilter,
    "orders": ChangeMerger,
    "daily-sales": DailySales,
    "product-board": ProductBoard,
    "customers": CustomerMetrics,
}


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    rules = ReadingRules(
        null_markers=(*NULL_MARKERS, *options.null_marker),
        date_formats=(YEAR_FIRST, DAY_FIRST if options.day_first else MONTH_FIRST),
    )
    flags = {
        name: getattr(options, name)
        for name in ("fail_fast", "never_empty", "infer_dates")
    }
    config = LoadConfig(
        options.target, options.table, options.format, options.member, rules, **flags
    )
    kind = options.kind or ("zip" if options.source.lower().endswith(".zip") else "csv")
    if kind == "zip":
        load_result = load.load_archives(
            list_archives(spark, options.source), config, key="source_file"
        )
    elif kind == "csv":
        load_result = load.load_csv_files(spark, options.source, config)
    else:
        load_result = load.load_records(read_uniform_csv(spark, options.source), config)
    if options.database:
        configured_database(spark, options.target).replace(
            load_result.orders.read(), options.table
        )


def _read_orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.database:
        return load.orders_table(
            spark, LoadConfig(options.target, options.table)
        ).read()
    # Snapshot the database table so that all statements see the same rows.
    orders = configured_database(spark, options.target).read(spark, options.table)
    return materialise_as_parquet(
        orders.withColumn("order_date", orders["order_date"].cast("date")), "orders"
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    config = ReportConfig(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(ReportConfig)
        }
    )
    reports_dir = f"{options.target}/{reporting.REPORTS_DIR}"
    reporting.write_reports(_read_orders(spark, options), reports_dir, config)
    for name in reporting.standard_reports():
        print(name)
        reporting.read_report(spark, reports_dir, name).show(
            options.show, truncate=False
        )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    script = (
        Path(options.script).read_text(encoding="utf-8")
        if options.script
        else sys.stdin.read()
    )
    # Scripts written for SQLite expect division by zero to return null.
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    for result in run_script(
        _read_orders(non_ansi_session, options), script, view=options.table
    ):
        result.show(options.show, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    writes_tables = "output" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, options.output)
        if writes_tables
        else job(spark, options.data)
    )
    if options.output:
        reporting.write_report(result, f"{options.output}/results", options.job)
        result = reporting.read_report(spark, f"{options.output}/results", options.job)
    result.show(options.show, truncate=40)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _STREAMS[options.job](spark, options.target)
    if options.keep_versions:
        job.keep_versions(options.keep_versions)
    if options.start_from:
        job.start_from(spark.read.parquet(options.start_from))
    input_stream = read_inbox(
        spark,
        options.inbox,
        SCHEMAS[job.source],
        files_per_batch=options.files_per_batch,
    )
    job.start(input_stream, every=options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=tillroll.__doc__)
    parser.add_argument("--log-file", help="also append the log to this file")
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "load", help="clean CSV exports or ZIP archives and replace the orders table"
    )
    command.set_defaults(action=_load)
    command.add_argument("source", help="a file or a folder of files")
    command.add_argument(
        "target", help="the folder for the orders table and the load's other tables"
    )
    command.add_argument(
        "--kind",
        choices=["csv", "zip", "uniform-csv"],
        help="zip for a .zip file and else csv by default; uniform-csv files share one header and may be compressed",
    )
    command.add_argument(
        "--table", default=ORDERS_TABLE, help="the name of the orders table"
    )
    command.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json"],
        help="its file format",
    )
    command.add_argument(
        "--member",
        default="orders.csv",
        help="the name of the export inside each archive",
    )
    command.add_argument(
        "--null-marker",
        action="append",
        default=[],
        help="one more spelling of a missing value",
    )
    command.add_argument(
        "--day-first", action="store_true", help="read 03/04/2023 as 3 April"
    )
    command.add_argument(
        "--infer-dates",
        action="store_true",
        help="for csv and zip: find each export's date format",
    )
    command.add_argument(
        "--never-empty",
        action="store_true",
        help="keep the table if not one export can be loaded",
    )
    command.add_argument(
        "--fail-fast",
        action="store_true",
        help="stop at bad input instead of listing it",
    )
    command.add_argument(
        "--database",
        action="store_true",
        help=f"also load the database in {CONNECTION_VARIABLE}",
    )

    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("target", help="the folder that was loaded")
    table_parser.add_argument(
        "--table", default=ORDERS_TABLE, help="the name of the orders table"
    )
    table_parser.add_argument(
        "--database",
        action="store_true",
        help=f"read it from the database in {CONNECTION_VARIABLE}",
    )

    command = commands.add_parser(
        "report",
        parents=[table_parser],
        help="write and print the eight standard reports",
    )
    command.set_defaults(action=_report)
    for field in dataclasses.fields(ReportConfig):
        flag = f"--{field.name.replace('_', '-')}"
        command.add_argument(
            flag,
            type=int,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )

    command = commands.add_parser(
        "sql",
        parents=[table_parser],
        help="run SQL statements against the orders table",
    )
    command.set_defaults(action=_sql)
    command.add_argument(
        "script", nargs="?", help="a file of statements; standard input by default"
    )

    commands.add_parser("jobs", help="list the ready-made jobs")

    command = commands.add_parser(
        "run", help="run a ready-made job on a folder of delivered tables"
    )
    command.set_defaults(action=_run)
    command.add_argument(
        "job",
        choices=list(discover_jobs()),
        metavar="job",
        help="a name that 'tillroll jobs' lists",
    )
    command.add_argument(
        "data",
        help="the folder with order_lines.parquet and the other delivered tables",
    )
    command.add_argument(
        "--output", help="the folder in which to keep the result and the job's tables"
    )

    command = commands.add_parser(
        "stream", help="follow a folder in which Parquet files arrive"
    )
    command.set_defaults(action=_stream)
    command.add_argument("job", choices=list(_STREAMS))
    command.add_argument("inbox", help="the folder to follow")
    command.add_argument(
        "target",
        help="the folder for the job's tables and checkpoint; it resumes from there",
    )
    command.add_argument(
        "--every",
        help="an interval like '5 minutes'; without one, stop once all input is taken",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="the most files that one batch takes",
    )
    command.add_argument(
        "--keep-versions",
        type=int,
        metavar="N",
        help="remove this run's rows once N versions old",
    )
    command.add_argument(
        "--start-from",
        metavar="LINES",
        help="for 'orders': Parquet lines that the table starts as",
    )
    return parser


def _configure_logging(log_file: str | None) -> None:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    logging.basicConfig(
        format="{asctime} {levelname:7} {message}", style="{", handlers=handlers
    )
    logging.getLogger(tillroll.__name__).setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:31} {job.__doc__.splitlines()[0]}")
        return 0
    if options.command == "stream" and options.start_from and options.job != "orders":
        parser.error("--start-from applies to the 'orders' stream only")

    _configure_logging(options.log_file)
    try:
        with stage(options.command):
            options.action(SparkSession.getActiveSession() or build_session(), options)
    except StageError as error:
        # Bad input and unreachable targets have self-explanatory messages; log a traceback for anything else.
        is_expected = isinstance(
            error.__cause__, (ValueError, RuntimeError, OSError, PySparkException)
        )
        log.error("%s", error, exc_info=not is_expected)
        return 1
    return 0
