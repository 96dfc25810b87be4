"""Monitoring streams for the quote feed: hourly load counts, and alerts on extreme returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_samp,
    trunc,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from quotekeep.analytics.series import compute_daily_returns
from quotekeep.functions.clock import load_delay_days
from quotekeep.functions.conditions import all_not_null, varies
from quotekeep.operators.upsert import append_new_rows, get_partition_values, upsert
from quotekeep.operators.versions import VersioningRule
from quotekeep.schema import ITEM, KEY
from quotekeep.session import cached, configured
from quotekeep.sources.table import Table
from quotekeep.streaming.runner import Runner

# Hourly counts increase monotonically, so the highest count is the latest version.
_HOURLY_COUNT_VERSIONS = VersioningRule(
    key=("load_month", "hour_start", "mrktctg"), version="row_count"
)


def load_count_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    """Return a table for hourly load counts, partitioned by month."""
    return Table(spark, name, ("load_month",), location=location, is_summary=True)


def count_loads(
    quotes: DataFrame, counts: Table, runner: Runner, state_stores: int = 4
) -> StreamingQuery:
    """Maintain counts of total, late and incomplete rows per market and hour of load time.

    The state is only one entry per market and hour, so Spark's state store can retain it indefinitely.
    """
    hourly_counts_df = (
        quotes.groupBy(window("update_ts", "1 hour").alias("hour"), "mrktctg")
        .agg(
            count("*").alias("row_count"),
            count_if(load_delay_days() > 1).alias("late_rows"),
            count_if(~all_not_null(*KEY, "clpr")).alias("incomplete_rows"),
        )
        .select(col("hour.start").alias("hour_start"), "*")
        .withColumn("load_month", trunc(col("hour_start").cast("date"), "month"))
        .drop("hour")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            upsert(counts, batch_df, _HOURLY_COUNT_VERSIONS)

    # A stream keeps one state store per shuffle partition; with a cluster's thousands, most would be empty.
    with configured(
        quotes.sparkSession, "spark.sql.shuffle.partitions", str(state_stores)
    ):
        return runner.start(hourly_counts_df, process_batch, output_mode="update")


def compute_return_baselines(quotes: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the mean and standard deviation of returns for items with ``min_days`` returns and nonzero variance."""
    baselines = (
        compute_daily_returns(quotes)
        .groupBy(*ITEM)
        .agg(
            count("*").alias("day_count"),
            avg("daily_return").alias("mean"),
            when(varies("daily_return"), stddev_samp("daily_return")).alias(
                "deviation"
            ),
        )
    )
    return baselines.filter((col("day_count") >= min_days) & (col("deviation") > 0))


def raise_alerts(
    quotes: DataFrame,
    baselines: DataFrame,
    alerts: Table,
    runner: Runner,
    limit: float = 3.0,
) -> StreamingQuery:
    """Append an alert for each return more than ``limit`` standard deviations from its item's baseline.

    Alerts are deduplicated: the same values alert only once, even if they are reloaded or the baselines change.
    """
    dedup_key = (*KEY, "clpr", "vs")
    z_score = ((col("daily_return") - col("mean")) / col("deviation")).alias("z_score")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Join per batch rather than on the stream, so polled items are deduplicated first and skew is split.
        scored_df = (
            batch_df.distinct().join(baselines, list(ITEM)).select(*dedup_key, z_score)
        )
        append_new_rows(
            alerts,
            scored_df.filter(F.abs("z_score") > limit),
            dedup_key,
            get_partition_values(batch_df, "basdt"),
        )

    return runner.start(
        compute_daily_returns(quotes).select(*dedup_key, "daily_return"), process_batch
    )
