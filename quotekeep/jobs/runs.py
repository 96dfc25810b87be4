"""Merge the records of fetch runs for a single date, a multi-date backfill, or the whole backlog.

All selected runs are merged as one batch, so each date partition is rewritten only once.
"""

import logging
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from quotekeep.errors import EmptyInputError
from quotekeep.operators.upsert import get_partition_values
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import merge_quotes
from quotekeep.warehouse.records import build_quotes_for_runs, filter_records_by_runs
from quotekeep.workspace import checkpoint_df, stored

log = logging.getLogger(__name__)


def parse_day(text: str) -> date:
    """Parse a date in the yyyyMMdd format passed by schedulers."""
    if len(text) != 8:
        raise ValueError(f"expected a date as yyyyMMdd, not {text!r}")
    return datetime.strptime(text, "%Y%m%d").date()


def with_row_counts(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``row_count``, the number of records each run received (0 if none)."""
    counts_df = records.groupBy("run_id").agg(count("*").alias("row_count"))
    return runs.join(counts_df, "run_id", "left").fillna({"row_count": 0})


def run_day(warehouse: Table, records: DataFrame, runs: DataFrame, day: str) -> None:
    """Merge the records fetched by the runs for ``day``, rewriting only the affected date partitions.

    Raises:
        EmptyInputError: The runs received no records. Nothing is written.
    """
    runs = runs.filter(col("run_date") == parse_day(day))
    records = filter_records_by_runs(records, runs)
    if records.isEmpty():
        raise EmptyInputError(f"no run for {day} received a record")
    merge_quotes(warehouse, build_quotes_for_runs(records, runs))


def backfill(
    warehouse: Table,
    records: DataFrame,
    runs: DataFrame,
    days: Iterable[str] | None = None,
    *,
    replays: int = 0,
) -> DataFrame:
    """Merge the runs for ``days`` (all ``runs`` by default) and return the status of each.

    A run without records is reported as ``failed`` and does not block the others. ``replays`` is the
    number of extra times to merge the same quotes into the written table, without rereading the records.
    """
    if days is not None:
        runs = runs.filter(col("run_date").isin([parse_day(day) for day in days]))
    # Deduplicate runs to avoid double-counting their records. The latest start time would take precedence anyway.
    start_times_df = runs.groupBy("run_id").agg(F.max("started_at").alias("started_at"))
    quotes_df = build_quotes_for_runs(
        filter_records_by_runs(records, runs),
        start_times_df,
        keep_unknown=True,
        carried=["run_id"],
    )
    if replays:
        # Materialize only for replays. For a single merge, it would cost more than the two-column count scan below.
        quotes_df = stored(quotes_df)
    run_date_counts_df = checkpoint_df(_count_by_run_and_date(quotes_df))
    statuses_df = checkpoint_df(_compute_run_statuses(runs, run_date_counts_df))
    status_counts = dict(statuses_df.groupBy("status").count().collect())
    if "failed" in status_counts:
        log.warning(
            "%d of %d runs received no records",
            status_counts["failed"],
            sum(status_counts.values()),
        )
    if "merged" in status_counts:
        dates = get_partition_values(run_date_counts_df, "basdt")
        for _ in range(1 + replays):
            merge_quotes(warehouse, quotes_df.filter(isnotnull("run_id")), dates)
    return statuses_df


def catch_up(
    warehouse: Table, ledger: Table, records: DataFrame, runs: DataFrame
) -> int:
    """Merge the runs not yet in ``ledger``, record them there, and return the number processed.

    The ledger is written last. An interrupted job reprocesses the same runs, which is safe as the merge is idempotent.
    """
    ledger.create_if_absent(
        _compute_run_statuses(runs, _count_by_run_and_date(records)).schema
    )
    pending_df = checkpoint_df(runs.join(ledger.read(), "run_id", "anti"))
    run_count = pending_df.count()
    if run_count:
        ledger.append(backfill(warehouse, records, pending_df))
    return run_count


def _count_by_run_and_date(quotes_df: DataFrame) -> DataFrame:
    """Count rows by run and date. One two-column scan yields both per-run counts and the affected partitions."""
    return quotes_df.groupBy("run_id", "basdt").count()


def _compute_run_statuses(runs: DataFrame, run_date_counts_df: DataFrame) -> DataFrame:
    counts_df = run_date_counts_df.groupBy("run_id").agg(
        F.sum("count").alias("row_count")
    )
    runs_with_counts_df = (
        runs.select("run_id", "run_date")
        .join(counts_df, "run_id", "left")
        .fillna({"row_count": 0})
    )
    return runs_with_counts_df.withColumn(
        "status", when(col("row_count") > 0, "merged").otherwise("failed")
    )
