"""Warehouse merges, extracts and version history queries."""

from datetime import date, datetime
from fractions import Fraction
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, dayofmonth, lit

from quotekeep.functions.conditions import null_safe_isin
from quotekeep.operators.joins import null_safe_join
from quotekeep.operators.upsert import get_partition_values, upsert
from quotekeep.operators.versions import VersioningRule, newest, add_version_numbers
from quotekeep.plans.common import (
    history,
    create_warehouse,
    raw_records,
    read_staged_quotes,
    stored,
)
from quotekeep.schema import QUOTE_COLUMNS
from quotekeep.session import run_concurrently
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.table import WRITE_MODES, Table
from quotekeep.warehouse import quotes, sums, upkeep
from quotekeep.warehouse.history import (
    union_versions,
    get_quotes_as_of,
    build_change_feed,
    build_revision_intervals,
)
from quotekeep.warehouse.publishing import audit_and_publish
from quotekeep.warehouse.records import typed_quotes
from quotekeep.warehouse.rollback import merge_with_snapshot, roll_back_loads
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.workspace import Workspace, checkpoint_df


def merge_latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all staged rows into the warehouse, keeping the latest version of each quote.

    Ties on load time are broken by the quote values, so the merge is order-independent and idempotent.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    StagedMerge(warehouse).run(read_staged_quotes(spark, folder))
    return warehouse.read()


def merge_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a merge after publishing half its dates, restart it, and return control totals.

    The restart relies only on persisted state. Its totals per date and market must match those of an
    uninterrupted merge.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    interrupted_merge = StagedMerge(warehouse)
    dates = sorted(interrupted_merge.stage(read_staged_quotes(spark, folder)), key=str)
    interrupted_merge.publish(dates[: len(dates) // 2])

    StagedMerge(quotes.quote_table(spark, warehouse.name)).run(
        read_staged_quotes(spark, folder)
    )
    return quotes.compute_control_totals(warehouse.read(), "basdt", "mrktctg").drop(
        "first_item", "last_item"
    )


def audit_then_publish(
    spark: SparkSession, folder: str, *, allowed_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Run write-audit-publish on the staged rows and return the outcome for each date.

    If a date's fraction of invalid quotes exceeds ``allowed_share``, it is not published and production
    keeps its existing rows.
    """
    workspace = Workspace(spark)
    audit_table = quotes.quote_table(spark, workspace.table_name("test"))
    return audit_and_publish(
        audit_table,
        create_warehouse(workspace, folder),
        read_staged_quotes(spark, folder),
        allowed_share,
    )


def upsert_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the date partitions present in the staged rows and report before/after counts per date.

    The merge does not read other partitions, so its cost is independent of the size of the history.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    affected_dates = quotes.merge_quotes(warehouse, read_staged_quotes(spark, folder))
    counts_before_df = (
        history(spark, folder).groupBy("basdt").agg(count("*").alias("rows_before"))
    )
    return null_safe_join(
        quotes.compute_control_totals(warehouse.read(), "basdt"),
        counts_before_df,
        ["basdt"],
        "left",
    ).select(
        "basdt",
        null_safe_isin("basdt", affected_dates).eqNullSafe(True).alias("touched"),
        coalesce("rows_before", lit(0)).alias("rows_before"),
        col("row_count").alias("rows_after"),
        "clpr_sum",
        "newest_update",
    )


def upsert_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest event per user and event type into a table partitioned by event date.

    The upsert works for any feed. Here the partition column is not part of the key, so a replaced row must
    be deleted from its old partition. Events are loaded in two batches: odd days first, then the rest.
    """
    rule = VersioningRule(
        ("user_id", "event_type"), "ts", tie_breakers=("event_id", "value", "props")
    )
    events_df = read_dataset(spark, folder, "events").select(
        *rule.key,
        "event_id",
        "ts",
        "value",
        "props",
        col("ts").cast("date").alias("event_date"),
    )
    table = Table(
        spark, Workspace(spark).table_name("latest_events"), ("event_date",), rule.key
    )
    is_odd_day = (dayofmonth("event_date") % 2).eqNullSafe(1)
    for batch_df in (events_df.filter(is_odd_day), events_df.filter(~is_odd_day)):
        upsert(table, batch_df, rule)
    return table.read()


def load_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the result of loading the staged rows with each write mode, into a missing and a populated table.

    ``append`` adds rows, ``overwrite`` replaces all rows, and ``empty_only`` prevents duplicate loads.
    """
    workspace = Workspace(spark)
    staged_df = read_staged_quotes(spark, folder).drop("batch_id")

    def load_and_summarize(mode: str, target_state: str, table_name: str) -> DataFrame:
        target = Table(spark, table_name)
        if target_state == "filled":
            target.append(history(spark, folder))
        loaded = target.load(staged_df, mode)
        return quotes.compute_control_totals(target.read()).select(
            lit(mode).alias("write_mode"),
            lit(target_state).alias("target_state"),
            lit(loaded).alias("loaded"),
            "row_count",
            "clpr_sum",
        )

    load_tasks = [
        partial(
            load_and_summarize,
            mode,
            target_state,
            workspace.table_name(f"{mode}_{target_state}"),
        )
        for mode, target_state in product(WRITE_MODES, ("absent", "filled"))
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *load_tasks))


def compact_to_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged rows to the latest version of each quote, with its version count.

    This shrinks a table bloated by retries and polling. The stored keys are validated for uniqueness.
    """
    target = quotes.quote_table(spark, Workspace(spark).table_name("compacted"))
    return quotes.compact_versions(read_staged_quotes(spark, folder), target).select(
        *QUOTE_COLUMNS, "version_count"
    )


def date_partitioned_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history in the warehouse layout and return control totals per date and market.

    Partitioning by date enables partition pruning, and clustering by market and name lets readers skip
    files and pages.
    """
    warehouse = create_warehouse(Workspace(spark), folder)
    return quotes.compute_control_totals(warehouse.read(), "basdt", "mrktctg").drop(
        "trqu_sum", "newest_update"
    )


def version_log_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Compact small files in an append-only version log and report before/after file counts per date.

    Partitions that were appended to more than once are rewritten. All rows are preserved.
    """
    version_log = create_warehouse(Workspace(spark), folder, "versions")
    version_log.append(read_staged_quotes(spark, folder).drop("batch_id"))
    files_before_df = checkpoint_df(
        upkeep.get_partition_file_stats(version_log).select(
            "basdt", col("file_count").alias("files_before")
        )
    )
    upkeep.compact_small_files(version_log)
    return null_safe_join(
        upkeep.get_partition_file_stats(version_log),
        files_before_df,
        ["basdt"],
        "inner",
    ).select(
        "basdt", "row_count", "files_before", col("file_count").alias("files_after")
    )


def market_range_extract(
    spark: SparkSession,
    folder: str,
    *,
    market: str = "GROWTH",
    first: date = date(2023, 7, 1),
    last: date = date(2023, 9, 30),
) -> DataFrame:
    """Extract one market's quotes for a date range with a SQL query on the warehouse table.

    Both bounds are inclusive, and only the matching date partitions are read.
    """
    return quotes.extract_market_quotes(
        create_warehouse(Workspace(spark), folder), market, first, last
    )


def market_day_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price sums per market and date over all raw records, including duplicates.

    These are control totals for the feed: the row counts add up to the number of records received.
    """
    received_df = typed_quotes(raw_records(spark, folder), lit(None))
    return stored(sums.price_sums(received_df), "market_day_sums")


def market_sums_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the warehouse's price sums after a merge.

    The result matches a full recompute, but only the dates affected by the merge are re-aggregated.
    """
    table = sums.sums_table(spark, Workspace(spark).table_name("sums"))
    table.overwrite(sums.price_sums(history(spark, folder)))
    merged_df = newest(_read_all_versions(spark, folder), quotes.QUOTE_VERSIONS)
    sums.refresh_sums(
        table,
        merged_df,
        get_partition_values(read_staged_quotes(spark, folder), "basdt"),
    )
    return table.read().select(*sums.SUM_COLUMNS)


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all stored and staged versions of each quote, where version 1 is the one a merge keeps.

    A merge discards all other versions, so the ranking is useful for debugging unexpected values.
    """
    return add_version_numbers(_read_all_versions(spark, folder), quotes.QUOTE_VERSIONS)


def merge_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each staged key as an insert, an update, a timestamp-only update (``restamp``) or a no-op.

    Downstream consumers can use this to refresh only what changed.
    """
    return build_change_feed(history(spark, folder), read_staged_quotes(spark, folder))


def quote_revision_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quote's revisions with their validity intervals (SCD Type 2).

    This preserves the provisional values that the warehouse overwrites. A reload with unchanged values
    does not start a new interval.
    """
    return build_revision_intervals(_read_all_versions(spark, folder))


def warehouse_as_of(
    spark: SparkSession, folder: str, *, moment: datetime = datetime(2023, 11, 15, 12)
) -> DataFrame:
    """Return a point-in-time view of the quotes as of ``moment``.

    Later corrections are excluded, which prevents look-ahead bias in analyses and backtests.
    """
    return get_quotes_as_of(_read_all_versions(spark, folder), moment)


def rollback_bad_load(
    spark: SparkSession, folder: str, *, day: date = date(2023, 11, 4)
) -> DataFrame:
    """Roll back one day's loads from the merged warehouse and return the quotes that change.

    Each quote reverts to its latest remaining version, or is deleted if it has none.
    """
    workspace = Workspace(spark)
    staged_df = read_staged_quotes(spark, folder)
    warehouse = create_warehouse(workspace, folder)
    snapshot = Table(spark, workspace.table_name("snapshot"))
    merge_with_snapshot(warehouse, staged_df, snapshot)
    return roll_back_loads(
        warehouse, snapshot.read(), staged_df, col("update_ts").cast("date") == day
    )


def _read_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    return union_versions(history(spark, folder), read_staged_quotes(spark, folder))
