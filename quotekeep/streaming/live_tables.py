"""Tables maintained incrementally from the quote stream: market sums, and the latest quote per company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quotekeep.analytics.series import filter_keyed_quotes
from quotekeep.operators.joins import broadcast_if_small
from quotekeep.operators.upsert import rewriting
from quotekeep.operators.versions import newest
from quotekeep.schema import FIGURES, ITEM
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.streaming.runner import Runner
from quotekeep.warehouse.quotes import QUOTE_VERSIONS, merge_quotes
from quotekeep.warehouse.sums import refresh_sums

RECENT_DAYS = 5
BUCKET_ITEMS = 50_000
_DAY = ("basdt", "update_ts", *FIGURES, "modified")


def keep_sums(
    quotes: DataFrame, winners: Table, sums: Table, runner: Runner
) -> StreamingQuery:
    """Maintain price sums per market and day, with corrections replacing the versions they supersede.

    ``winners`` stores the latest version of each quote; the sums for a micro-batch's dates are recomputed from it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dates = merge_quotes(winners, batch_df)
        refresh_sums(sums, winners.read(), dates)

    return runner.start(quotes, process_batch)


def snapshot_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    """Return a table with one row per item, hash-partitioned so that a small batch rewrites only some buckets."""
    return Table(spark, name, ("bucket",), ITEM, location)


def keep_snapshot(
    quotes: DataFrame, snapshot: Table, expected_items: int, runner: Runner
) -> StreamingQuery:
    """Maintain each item's latest quote and its mean closing price over its last five dates.

    Each row stores those five quotes in ``recent``. No other state is needed, because an older date can
    never re-enter the window. Only the items in a micro-batch are recomputed; other rows in their buckets
    are copied unchanged. ``expected_items`` sets the number of buckets when the table is first created.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        snapshot.create_if_absent(_snapshot_rows(batch_df).schema)
        # Rows staged by an interrupted batch can duplicate any item, so recompute all of them in that case.
        was_interrupted = snapshot.staging.was_written()
        with rewriting(snapshot, batch_df) as (_, existing_df):
            affected_items_df = broadcast_if_small(
                (existing_df if was_interrupted else batch_df).select(*ITEM).distinct()
            )
            recent_df = existing_df.join(affected_items_df, list(ITEM), "semi").select(
                "bucket", *ITEM, inline("recent")
            )
            updated_df = _snapshot_rows(recent_df.unionByName(batch_df))
            snapshot.replace_partitions(
                updated_df.unionByName(
                    existing_df.join(affected_items_df, list(ITEM), "anti")
                )
            )

    layout_table = snapshot.companion("layout")
    layout_table.load(
        create_local_df(
            snapshot.spark, [(1 + expected_items // BUCKET_ITEMS,)], "buckets long"
        ),
        "empty_only",
    )
    bucket = pmod(xxhash64(*ITEM), lit(layout_table.read().first().buckets)).alias(
        "bucket"
    )
    return runner.start(
        filter_keyed_quotes(quotes).select(bucket, *ITEM, *_DAY), process_batch
    )


def _snapshot_rows(versions: DataFrame) -> DataFrame:
    latest_first = sort_array(collect_list(struct(*_DAY)), asc=False)
    items_df = (
        newest(versions, QUOTE_VERSIONS)
        .groupBy(*ITEM, "bucket")
        .agg(F.slice(latest_first, 1, RECENT_DAYS).alias("recent"))
    )
    closes = array_compact("recent.clpr")
    total = aggregate(closes, lit(0.0), lambda acc, close: acc + close)
    return items_df.select(
        *ITEM,
        *(
            col("recent")[0][name].alias(name)
            for name in ("basdt", "clpr", "trqu", "update_ts")
        ),
        size("recent").alias("recent_days"),
        try_divide(total, size(closes)).alias("recent_mean"),
        "recent",
        "bucket",
    )
