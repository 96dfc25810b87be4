"""Command-line interface with one subcommand per job, invoked by a scheduler or ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from quotekeep.errors import JobError
from quotekeep.jobs import run_log, runs
from quotekeep.jobs.daily import run_daily
from quotekeep.jobs.extract import extract
from quotekeep.jobs.load import bulk_load, reload_warehouse
from quotekeep.jobs.rebuild import rebuild_warehouse
from quotekeep.jobs.transform import TransformJob
from quotekeep.plans import named_queries
from quotekeep.schema import (
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    WAREHOUSE_DESCRIPTOR,
    Descriptor,
)
from quotekeep.session import build_session
from quotekeep.sources.csv_folders import scan_uniform_csv
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.files import read_whole_files
from quotekeep.sources.payloads import read_payload_files
from quotekeep.sources.table import WRITE_MODES, Table
from quotekeep.streaming.intake import keep_merged
from quotekeep.streaming.runner import Runner
from quotekeep.warehouse.publishing import audit_and_publish
from quotekeep.warehouse.quotes import quote_table
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.warehouse.upkeep import compact_small_files
from quotekeep.workspace import join_path, temporary_workspaces

log = logging.getLogger(__name__)

Options = argparse.Namespace

_OUTPUT_HELP = "a new folder for the result as Parquet; default: show the first rows"
_POSITIONAL_HELP = {
    "table": "the warehouse table's name",
    "payloads": "files with one answer each and the request date (yyyyMMdd) in their path",
    "folder": "the base folder for the files of each stage",
    "raw_folder": "where the raw CSV goes",
    "report_folder": "where files without records are listed",
    "raw": "the raw file or folder in the base folder",
    "transformed": "the subfolder for the rows",
    "aggregated": "the subfolder for the sums",
    "csv_files": "a folder of transformed CSV",
    "pattern": "transformed CSV files, such as 'transformed/*/*.csv'",
    "landing_folder": "answers and raw files, each named <load time>@<anything>.json or .csv",
    "test_table": "the table in which the merge is tried",
    "rejects_folder": "where unreadable lines go",
    "quotes": "Parquet with the warehouse's columns",
    "data": "the folder that holds the datasets, such as raw_quotes.parquet and load_runs.parquet",
    "day": "a date as yyyyMMdd",
    "inbox": "the folder to watch",
    "progress_folder": "where the stream notes how far it has got",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if input or output validation fails, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotekeep").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"quotekeep {options.command}"
    )
    try:
        with temporary_workspaces():
            options.run(spark, options)
    except JobError as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    return 0


def _extract(spark: SparkSession, options: Options) -> None:
    """Extract records from API responses and write them as raw CSV."""
    extract(
        read_payload_files(spark, options.payloads),
        options.raw_folder,
        options.report_folder,
    )


def _transform(spark: SparkSession, options: Options) -> None:
    """Transform raw CSV to the warehouse schema and compute price sums."""
    job = TransformJob(
        options.folder,
        options.transformed,
        options.aggregated,
        mode=options.mode,
        log_path=options.log_path,
        name_markets=options.name_markets,
    )
    source_path = join_path(options.folder, options.raw)
    if options.reader == "checked":
        job.run_on_files(read_whole_files(spark, source_path), options.load_time)
    else:
        job.run_on_records(
            scan_uniform_csv(spark, source_path, options.reader == "inferred"),
            options.load_time,
        )


def _reload(spark: SparkSession, options: Options) -> None:
    """Load transformed CSV and overwrite the whole warehouse with the latest row per quote."""
    files_df = read_whole_files(spark, options.csv_files)
    reload_warehouse(
        _get_warehouse_table(spark, options),
        files_df,
        options.rejects_folder,
        "**.csv",
        _load_descriptor(options),
    )


def _bulk_load(spark: SparkSession, options: Options) -> None:
    """Merge transformed CSV of any size into the affected date partitions and report line counts per file."""
    warehouse = _get_warehouse_table(spark, options)
    _write_or_show(
        bulk_load(
            warehouse,
            options.pattern,
            options.rejects_folder,
            _load_descriptor(options),
        ),
        options,
    )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the warehouse from all landed API responses and raw files."""
    rebuild_warehouse(
        _get_warehouse_table(spark, options),
        options.landing_folder,
        options.report_folder,
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Merge Parquet quotes into a test table and publish the dates that pass the audit."""
    test_table = quote_table(spark, options.test_table, options.test_location)
    staged_df = spark.read.parquet(options.quotes)
    _write_or_show(
        audit_and_publish(
            test_table,
            _get_warehouse_table(spark, options),
            staged_df,
            options.allowed_share,
        ),
        options,
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Write Parquet quotes to a table as is, without merging."""
    quotes_df = spark.read.parquet(options.quotes).select(*QUOTE_COLUMNS)
    if not _get_warehouse_table(spark, options).load(quotes_df, options.write_mode):
        raise JobError(f"{options.table} is not empty")


def _tidy(spark: SparkSession, options: Options) -> None:
    """Compact the small files left by appends to a quote table."""
    table = _get_warehouse_table(spark, options)
    table.create_if_absent(QUOTE_SCHEMA)
    StagedMerge(table).finish()
    log.info("rewrote %d dates", len(compact_small_files(table)))


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge Parquet quotes into the warehouse, completing any interrupted merge."""
    StagedMerge(_get_warehouse_table(spark, options)).run(
        spark.read.parquet(options.quotes)
    )


def _daily(spark: SparkSession, options: Options) -> None:
    """Run the end-to-end pipeline from API responses to the warehouse."""
    run_daily(
        read_payload_files(spark, options.payloads),
        _get_warehouse_table(spark, options),
        options.folder,
    )


def _run_day(spark: SparkSession, options: Options) -> None:
    """Merge the records fetched by the runs for a single date."""
    runs.run_day(
        _get_warehouse_table(spark, options),
        *_read_records_and_runs(spark, options),
        options.day,
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Merge the records fetched by the runs for multiple dates."""
    runs.backfill(
        _get_warehouse_table(spark, options),
        *_read_records_and_runs(spark, options),
        options.days,
    ).show()


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Merge all runs not yet recorded in the warehouse's ledger table."""
    warehouse = _get_warehouse_table(spark, options)
    run_count = runs.catch_up(
        warehouse,
        warehouse.companion("ledger"),
        *_read_records_and_runs(spark, options),
    )
    log.info("worked off %d runs", run_count)


def _follow(spark: SparkSession, options: Options) -> None:
    """Stream Parquet quotes from a folder and merge them into the warehouse."""
    reader = spark.readStream.schema(QUOTE_SCHEMA).option(
        "maxBytesPerTrigger", options.batch_bytes
    )
    stream_df = reader.parquet(options.inbox, recursiveFileLookup=True)
    runner = Runner(options.progress_folder, options.interval)
    keep_merged(
        stream_df, _get_warehouse_table(spark, options), runner
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a data folder."""
    _write_or_show(options.query(spark, options.data), options)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _get_warehouse_table(spark: SparkSession, options: Options) -> Table:
    return quote_table(spark, options.table, options.location)


def _load_descriptor(options: Options) -> Descriptor:
    return (
        json.loads(options.descriptor.read_text())
        if options.descriptor
        else WAREHOUSE_DESCRIPTOR
    )


def _read_records_and_runs(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, options.data, "raw_quotes"), read_dataset(
        spark, options.data, "load_runs"
    )


def _to_absolute_path(path: str) -> str:
    """Make a local path absolute, since the catalog resolves relative paths against its own directory."""
    return path if urlparse(path).scheme else str(Path(path).absolute())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotekeep", description="Jobs of the daily quote warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Options], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional, help=_POSITIONAL_HELP[positional])
        if "table" in positionals:
            subparser.add_argument(
                "--location",
                type=_to_absolute_path,
                help="the table's folder; needed without a metastore",
            )
        return subparser

    add_command("daily", _daily, "table", "payloads", "folder")
    add_command("extract", _extract, "payloads", "raw_folder", "report_folder")
    _add_transform_options(
        add_command(
            "transform", _transform, "folder", "raw", "transformed", "aggregated"
        )
    )
    reload_parser = add_command(
        "reload", _reload, "table", "csv_files", "rejects_folder"
    )
    bulk_load_parser = add_command(
        "bulk-load", _bulk_load, "table", "pattern", "rejects_folder"
    )
    publish_parser = add_command("publish", _publish, "table", "test_table", "quotes")
    publish_parser.add_argument(
        "--test-location", type=_to_absolute_path, help="the test table's folder"
    )
    publish_parser.add_argument(
        "--allowed-share",
        type=Fraction,
        default="1/200",
        help="of faulty rows; default: %(default)s",
    )
    for csv_load_parser in (reload_parser, bulk_load_parser):
        csv_load_parser.add_argument(
            "--descriptor",
            type=Path,
            help="a JSON list of {mode, name, type} for the files",
        )
    for report_parser in (bulk_load_parser, publish_parser):
        report_parser.add_argument("--output", help=_OUTPUT_HELP)
    add_command("rebuild", _rebuild, "table", "landing_folder", "report_folder")
    load_parser = add_command("load", _load, "table", "quotes")
    load_parser.add_argument(
        "--write-mode",
        choices=WRITE_MODES,
        default="empty_only",
        help="default: %(default)s",
    )
    add_command("merge", _merge, "table", "quotes")
    add_command("run-day", _run_day, "table", "data", "day")
    add_command("backfill", _backfill, "table", "data").add_argument(
        "days", nargs="+", help=_POSITIONAL_HELP["day"]
    )
    add_command("catch-up", _catch_up, "table", "data")
    follow_parser = add_command("follow", _follow, "table", "inbox", "progress_folder")
    follow_parser.add_argument(
        "--interval",
        help="such as '1 minute'; default: work off what is there and stop",
    )
    follow_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=8 << 30,
        help="files beyond these wait for the next batch",
    )
    add_command("tidy", _tidy, "table")
    _add_query_parsers(add_command("query", _query))
    return parser


def _add_transform_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--mode", choices=run_log.MODES, default=run_log.ONLY_TRANSFORM)
    parser.add_argument(
        "--log-path", "--log_path", help="default: logfiles, beside the base folder"
    )
    parser.add_argument(
        "--load-time", type=datetime.fromisoformat, help="market time; default: now"
    )
    parser.add_argument(
        "--name-markets", action="store_true", help="add the market to the sums"
    )
    parser.add_argument(
        "--reader",
        choices=("checked", "uniform", "inferred"),
        default="checked",
        help="check each file by its own header, or split large uniform files, or also infer their types",
    )


def _add_query_parsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="name", required=True)
    for name, query in named_queries().items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help=_POSITIONAL_HELP["data"])
        subparser.add_argument("--output", help=_OUTPUT_HELP)
