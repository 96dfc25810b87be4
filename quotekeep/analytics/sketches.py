"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from quotekeep.analytics.series import month_start
from quotekeep.functions.conditions import all_not_null, is_finite
from quotekeep.warehouse.records import parse_raw_column

# 2^14 HyperLogLog buckets: 8 KB per sketch, with a standard error of 0.8%.
DISTINCT_PRECISION = 14
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a frequent value's count is below 0.09% of the row count.
FREQUENT_ITEM_COUNTERS = 3_000
_MERGE_FAN_IN = 256


def daily_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of distinct names and quotes per market and day."""
    parsed_records = records.filter(
        (col("itmsnm") != "") & (col("mrktctg") != "")
    ).withColumn("basdt", parse_raw_column("basdt"))
    return (
        parsed_records.groupBy("mrktctg", "basdt")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("itmsnm"), DISTINCT_PRECISION).alias("names"),
            hll_sketch_agg(xxhash64("itmsnm", "basdt"), DISTINCT_PRECISION).alias(
                "quotes"
            ),
        )
        .filter(isnotnull("basdt"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct counts per market and month, and per market (null ``month_start``)."""
    return (
        sketches.withColumn("month_start", month_start())
        .groupingSets(
            [["mrktctg", "month_start"], ["mrktctg"]], "mrktctg", "month_start"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("names")).alias("name_estimate"),
            hll_sketch_estimate(hll_union_agg("quotes")).alias("quote_estimate"),
        )
    )


def filter_quotes_with_change_rate(quotes: DataFrame) -> DataFrame:
    """Keep the quotes with a non-null market and date and a finite percentage change."""
    return quotes.filter(all_not_null("mrktctg", "basdt") & is_finite("fltrt"))


def compute_change_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of the daily percentage change per market and month."""
    estimates = percentile_approx("fltrt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_quotes_with_change_rate(quotes)
        .groupBy("mrktctg", month_start())
        .agg(
            count("*").alias("row_count"),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def find_frequent_values(
    records: DataFrame, columns: tuple[str, ...], min_frequency: float = 0.009
) -> DataFrame:
    """Find each string column's values with an estimated relative frequency of at least ``min_frequency``.

    Runs in one pass. Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    unpivoted = records.unpivot([], list(columns), "field_name", "field_value")
    merge_bucket = pmod(spark_partition_id(), lit(_MERGE_FAN_IN)).alias("lane")
    num_counters = lit(FREQUENT_ITEM_COUNTERS)
    top_k = lit(min(int(2 / min_frequency), FREQUENT_ITEM_COUNTERS))
    partial_sketches = (
        unpivoted.select("*", merge_bucket)
        .groupBy("field_name", "lane")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "field_value", num_counters).alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("field_name").agg(
        F.sum("rows").alias("total_rows"),
        call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
    )
    top_values = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return merged_sketches.select(
        "field_name", top_values.alias("field_value", "row_estimate"), "total_rows"
    ).filter(
        isnotnull("field_value")
        & (col("row_estimate") >= min_frequency * col("total_rows"))
    )
