"""Streaming jobs, each run by replaying a full dataset in several batches with one stop and restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quotekeep.plans.common import history, create_warehouse, read_staged_quotes, stored
from quotekeep.schema import ITEM, KEY
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.table import Table
from quotekeep.streaming import intake, live_tables, monitors
from quotekeep.streaming.replay import StreamReplay
from quotekeep.streaming.runner import Runner
from quotekeep.warehouse.quotes import quote_table
from quotekeep.warehouse.sums import SUM_COLUMNS, sums_table
from quotekeep.workspace import Workspace


def stream_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest API payloads as they arrive, appending each typed record exactly once.

    Payloads with no records are written to a rejects table along with their raw text.
    """
    workspace = Workspace(spark)
    payloads_df = read_dataset(spark, folder, "api_payloads")
    records_table = intake.record_table(spark, workspace.table_name("records"))
    rejects_table = intake.reject_table(spark, workspace.table_name("rejects"))
    _run(
        workspace,
        payloads_df,
        "fetched_at",
        intake.ingest_payloads,
        records_table,
        rejects_table,
    )
    return records_table.read().drop(intake.BATCH_COLUMN)


def stream_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged rows into the warehouse as they arrive and return its final contents.

    The result matches a single batch merge, even with late or duplicate rows.
    """
    workspace = Workspace(spark)
    warehouse = create_warehouse(workspace, folder)
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        intake.keep_merged,
        warehouse,
    )
    return warehouse.read()


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered staged rows into a version log that stores each distinct row once.

    The log itself is the deduplication state, so duplicates are detected even weeks later.
    """
    workspace = Workspace(spark)
    version_log = quote_table(spark, workspace.table_name("versions"))
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        intake.log_distinct_versions,
        version_log,
    )
    return version_log.read()


def stream_market_day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain price sums per market and date, with corrected quotes replacing their earlier values.

    After each batch, the affected dates are re-aggregated from the latest quote versions.
    """
    workspace = Workspace(spark)
    latest_quotes_table = quote_table(spark, workspace.table_name("winners"))
    price_sums_table = sums_table(spark, workspace.table_name("sums"))
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        live_tables.keep_sums,
        latest_quotes_table,
        price_sums_table,
    )
    return price_sums_table.read().select(*SUM_COLUMNS)


def stream_item_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a snapshot of each company's latest quote and the mean of its last five closes.

    A late correction to an earlier date can change the mean but does not replace the latest quote.
    """
    workspace = Workspace(spark)
    snapshot = live_tables.snapshot_table(spark, workspace.table_name("snapshot"))
    item_count = (
        read_staged_quotes(spark, folder)
        .agg(approx_count_distinct(xxhash64(*ITEM)))
        .first()[0]
    )
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        live_tables.keep_snapshot,
        snapshot,
        item_count,
    )
    return snapshot.read().drop("recent", "bucket")


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain counts of total, late and incomplete rows per market and load hour.

    Hourly windows are never finalized, so a delayed batch is still counted in the correct hour.
    """
    workspace = Workspace(spark)
    counts_table = monitors.load_count_table(spark, workspace.table_name("load_counts"))
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        monitors.count_loads,
        counts_table,
    )
    return counts_table.read().drop("load_month")


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on incoming quotes whose return is an outlier relative to the company's history.

    An outlier is more than three standard deviations from the mean. Identical values alert only once.
    """
    workspace = Workspace(spark)
    baselines_df = stored(
        monitors.compute_return_baselines(history(spark, folder)), "baselines"
    )
    alerts_table = Table(spark, workspace.table_name("alerts"), ("basdt",))
    _run(
        workspace,
        read_staged_quotes(spark, folder),
        "batch_id",
        monitors.raise_alerts,
        baselines_df,
        alerts_table,
    )
    return alerts_table.read().select(*KEY, "clpr", "vs", "z_score")


def _run(
    workspace: Workspace,
    rows: DataFrame,
    arrival_column: str,
    job: Callable[..., StreamingQuery],
    *job_args
) -> None:
    """Run ``job`` to completion on two batches, then restart it from its checkpoint for the third."""
    replay = StreamReplay(rows, arrival_column, workspace.path("inbox"), deliveries=3)
    runner = Runner(workspace.path("progress"))
    job(replay.land(2), *job_args, runner).awaitTermination()
    job(replay.land(), *job_args, runner).awaitTermination()
