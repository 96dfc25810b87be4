"""End-to-end runs of the batch jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from quotekeep.errors import EmptyInputError
from quotekeep.functions.clock import market_time_literal
from quotekeep.jobs import load, run_log, runs
from quotekeep.jobs.daily import run_daily
from quotekeep.jobs.extract import extract
from quotekeep.jobs.intake import ingest_records
from quotekeep.jobs.rebuild import build_landing_file_name, rebuild_warehouse
from quotekeep.jobs.transform import TransformJob
from quotekeep.plans.common import (
    read_fetch_runs,
    history,
    create_warehouse,
    raw_records,
)
from quotekeep.sources.csv_files import path_matches
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.files import land_files
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import quote_table
from quotekeep.warehouse.records import build_quotes_for_runs
from quotekeep.workspace import Workspace

log = logging.getLogger(__name__)

LOAD_TIME = datetime(2024, 6, 3, 9)


def daily_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily job on all landed API payloads and return the warehouse contents.

    Payloads are extracted to raw CSV, converted to transformed CSV and price sums, and merged via staging.
    Each quote uses its fetch time as its load time, so retries are idempotent.
    """
    workspace = Workspace(spark)
    warehouse = create_warehouse(workspace, folder)
    run_daily(
        read_dataset(spark, folder, "api_payloads"), warehouse, workspace.path("files")
    )
    return warehouse.read()


def extract_payloads_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the records of all landed API payloads to raw CSV verbatim and read them back.

    Preserving the raw text lets downstream stages be rerun without calling the API again.
    """
    workspace = Workspace(spark)
    payloads_df = read_dataset(spark, folder, "api_payloads")
    return extract(payloads_df, workspace.path("raw"), workspace.path("refused")).read(
        spark
    )


def transform_raw_files(
    spark: SparkSession, folder: str, *, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Transform the valid lines of all raw files to the warehouse schema and read the output back.

    Each file is parsed using its own header. Invalid files and lines are quarantined with a reason,
    and unparseable values become null.
    """
    job = TransformJob(Workspace(spark).path("files"))
    job.run_on_files(read_dataset(spark, folder, "raw_files"), load_time)
    return job.read_transformed(spark)


def aggregate_raw_files(
    spark: SparkSession, folder: str, *, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Run the transform job and return its price sums per market and day.

    The output schema omits the market, so consumers see one unlabelled row per market. Dates are integers like 20240102.
    """
    job = TransformJob(Workspace(spark).path("files"))
    job.run_on_files(read_dataset(spark, folder, "raw_files"), load_time)
    return job.read_aggregated(spark)


def load_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load a copy of the warehouse and the valid lines of the transformed files into staging and return it.

    Staging keeps every version, including duplicates, so a load can be inspected before the merge.
    """
    workspace = Workspace(spark)
    staging = Table(spark, workspace.table_name("staging"))
    files_df = read_dataset(spark, folder, "staged_files")
    load.load_to_staging(
        staging, history(spark, folder), files_df, workspace.path("rejected")
    )
    return staging.read()


def reload_from_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Fully reload and return the warehouse: copy it, append the transformed files, keep the latest row per key.

    All date partitions are rewritten, so this also repairs a table that has duplicate keys.
    """
    workspace = Workspace(spark)
    warehouse = create_warehouse(workspace, folder)
    files_df = read_dataset(spark, folder, "staged_files")
    load.reload_warehouse(warehouse, files_df, workspace.path("rejected"))
    return warehouse.read()


def bulk_load_with_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Land the transformed files, merge them into the warehouse and return a load receipt per file.

    Receipts count the accepted, rejected and currently stored lines, so no file is silently dropped.
    Large files are split across tasks, and only the date partitions present in the files are rewritten.
    """
    workspace = Workspace(spark)
    files_df = read_dataset(spark, folder, "staged_files").filter(
        path_matches(load.TRANSFORMED_FILES_GLOB)
    )
    land_files(
        files_df.withColumn("name", format_string("%d.csv", "file_id")),
        workspace.path("landed"),
    )
    warehouse = create_warehouse(workspace, folder)
    receipts_df = load.bulk_load(
        warehouse, workspace.path("landed", "*.csv"), workspace.path("rejected")
    )
    file_id = regexp_extract("file_path", r"(-?\d+)\.csv\z", 1).cast("long")
    return receipts_df.withColumn("file_path", file_id).withColumnRenamed(
        "file_path", "file_id"
    )


def rebuild_from_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from scratch using only landed API payloads and raw files, and return it.

    This is the disaster recovery path. Every file that yields no records is reported.
    """
    workspace = Workspace(spark)
    payloads_df = read_dataset(spark, folder, "api_payloads")
    raw_files_df = read_dataset(spark, folder, "raw_files").filter(
        path_matches("**.csv")
    )
    files_df = payloads_df.select(
        build_landing_file_name("fetched_at", "payload_id", "json"), "body"
    )
    files_df = files_df.union(
        raw_files_df.select(
            build_landing_file_name("landed_at", "file_id", "csv"), "body"
        )
    )
    land_files(files_df, workspace.path("landed"))
    warehouse = quote_table(spark, workspace.table_name("quotes"))
    rebuild_warehouse(warehouse, workspace.path("landed"), workspace.path("reports"))
    return warehouse.read()


def single_day_run(
    spark: SparkSession, folder: str, *, day: str = "20230914"
) -> DataFrame:
    """Run the incremental load for one date and return the warehouse, unchanged if the date has no records.

    All fetch attempts for the date are included. Only the trading dates present in their records are rewritten.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    try:
        runs.run_day(
            warehouse, raw_records(spark, folder), read_fetch_runs(spark, folder), day
        )
    except EmptyInputError as error:
        log.error("the run failed: %s", error)
    return warehouse.read()


def backfill_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all backfill runs, replay the idempotent merge once, and return the warehouse.

    All dates are processed in a single job. Empty runs are reported and do not block the others.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    backfill_runs_df = read_fetch_runs(spark, folder).filter(
        col("run_kind") == "backfill"
    )
    runs.backfill(warehouse, raw_records(spark, folder), backfill_runs_df, replays=1)
    return warehouse.read()


def catch_up_with_resume(
    spark: SparkSession, folder: str, *, stop_at: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Process the backlog in two passes, followed by a no-op third pass, and return the warehouse.

    A ledger records each run once its rows are committed, so only unfinished runs are redone after an outage.
    """
    workspace = Workspace(spark)
    warehouse = create_warehouse(workspace, folder)
    ledger = Table(spark, workspace.table_name("ledger"))
    backlog_df = read_fetch_runs(spark, folder)
    for runs_df in (
        backlog_df.filter(col("started_at") < market_time_literal(stop_at)),
        backlog_df,
        backlog_df,
    ):
        runs.catch_up(warehouse, ledger, raw_records(spark, folder), runs_df)
    return warehouse.read()


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the year and row count of every run in logging mode to the run log and return the log.

    The counts make drops in feed volume easy to spot. The log is append-only.
    """
    log_path = run_log.default_log_path(Workspace(spark).path("files"))
    run_log.append_entries(read_dataset(spark, folder, "run_log"), log_path)
    entries_df = run_log.build_log_entries(
        raw_records(spark, folder), read_fetch_runs(spark, folder)
    )
    run_log.append_entries(entries_df, log_path)
    return run_log.read_log(spark, log_path)


def typed_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Cast every raw record to the warehouse schema, using its run's start time as the load time.

    This is the permissive ingestion path: no rows are dropped, and unparseable values become null.
    """
    return build_quotes_for_runs(
        raw_records(spark, folder), read_fetch_runs(spark, folder), keep_unknown=True
    )


def raw_quote_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Run strict ingestion and return the quarantined records verbatim, with their invalid field names.

    Valid records go to a typed table. The job fails unless the two tables' row counts add up to the input count.
    """
    workspace = Workspace(spark)
    quarantine = Table(spark, workspace.table_name("quarantine"))
    ingest_records(
        raw_records(spark, folder),
        quote_table(spark, workspace.table_name("typed")),
        quarantine,
    )
    return quarantine.read()
