"""Row count, lateness and warehouse reconciliation checks for fetch runs and staged batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    struct,
)

from quotekeep.functions.clock import load_delay_days
from quotekeep.functions.conditions import null_safe_isin
from quotekeep.jobs.runs import with_row_counts
from quotekeep.operators.joins import broadcast_if_small, null_safe_join
from quotekeep.operators.upsert import get_partition_values
from quotekeep.operators.versions import aggregate_by_key
from quotekeep.schema import FIGURES, ITEM, KEY


def check_row_counts(runs_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Flag whether each run received any rows, and whether any attempt for the same date did."""
    run_counts_df = with_row_counts(
        runs_df.select("run_id", "run_date", "attempt"), records_df
    )
    return run_counts_df.withColumn("passed", col("row_count") > 0).withColumn(
        "date_loaded", F.max("passed").over(Window.partitionBy("run_date"))
    )


def reconcile_quotes(received_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Reconcile the latest received quotes with the stored quotes, per date and market.

    Only dates present in both inputs are compared, and only rows for those dates are shuffled.
    """
    common_dates = (
        get_partition_values(received_df, "basdt")
        & get_partition_values(stored_df, "basdt")
    ) - {None}
    quote_values = struct(*FIGURES).alias("figures")
    combined_df = received_df.select(
        *KEY, struct("update_ts", quote_values).alias("raw")
    ).unionByName(
        stored_df.select(*KEY, quote_values.alias("stored")), allowMissingColumns=True
    )
    latest_value_aggs = F.max("raw")["figures"].alias("raw"), F.max("stored").alias(
        "stored"
    )
    per_key_df = aggregate_by_key(
        combined_df.filter(null_safe_isin("basdt", common_dates)),
        KEY,
        *latest_value_aggs
    )
    return per_key_df.groupBy("basdt", "mrktctg").agg(
        count_if(col("raw") == col("stored")).alias("matching"),
        count_if(col("raw") != col("stored")).alias("differing"),
        count_if(isnull("stored")).alias("only_raw"),
        count_if(isnull("raw")).alias("only_stored"),
    )


def measure_lateness(staged_df: DataFrame) -> DataFrame:
    """Compute each batch's maximum load delay and its counts of late and outdated quotes.

    A quote is late if it was loaded two or more days after its trading date, and outdated if an earlier
    batch contained a newer version of it.
    """
    delay_days = load_delay_days()
    batch_stats_df = staged_df.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        count_distinct("basdt").alias("date_count"),
        F.max(delay_days).alias("max_delay_days"),
        count_if(delay_days > 1).alias("late_rows"),
    )
    return batch_stats_df.join(
        _count_outdated_rows(staged_df), "batch_id", "left"
    ).fillna({"outdated_rows": 0})


def _count_outdated_rows(staged_df: DataFrame) -> DataFrame:
    """Count the rows in each batch that are superseded by a newer version in an earlier batch.

    Rows are pre-aggregated so the window processes one row per quote and batch, regardless of duplicates.
    The superseded keys are usually small enough to broadcast, which avoids shuffling the rows of
    frequently polled items.
    """
    quote_batch_key = (*ITEM, "basdt", "batch_id")
    versions_df = staged_df.filter(isnotnull("update_ts")).select(
        *quote_batch_key, "update_ts"
    )
    prior_batches_window = (
        Window.partitionBy(*ITEM, "basdt")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_df = (
        versions_df.groupBy(*quote_batch_key)
        .agg(F.min("update_ts").alias("oldest"), F.max("update_ts").alias("newest"))
        .withColumn("known", F.max("newest").over(prior_batches_window))
        .filter(col("known") > col("oldest"))
    )
    return (
        null_safe_join(
            versions_df, broadcast_if_small(superseded_df), quote_batch_key, "inner"
        )
        .filter(col("update_ts") < col("known"))
        .groupBy("batch_id")
        .agg(count("*").alias("outdated_rows"))
    )
