"""Sums of the close, open, high and low prices per market and day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quotekeep.functions.conditions import null_safe_isin
from quotekeep.schema import PRICES
from quotekeep.sources.table import Table

SUM_COLUMNS = ("mrktctg", "basdt", "row_count", *PRICES)


def price_sums(quotes: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum prices per market and day. Partial aggregation before the shuffle prevents skew from large markets."""
    sum_exprs = (F.sum(price_col).alias(price_col) for price_col in PRICES)
    return quotes.groupBy("mrktctg", "basdt", *extra_group_cols).agg(
        count("*").alias("row_count"), *sum_exprs
    )


def sums_table(spark: SparkSession, name: str, location: str | None = None) -> Table:
    """Return a summary table partitioned by date, so that individual dates can be overwritten."""
    return Table(spark, name, ("basdt",), location=location, is_summary=True)


def refresh_sums(
    summary_table: Table, quotes: DataFrame, dates: Collection[date | None]
) -> None:
    """Recompute the sums for ``dates`` from the merged ``quotes``. Unlike applying deltas, this is idempotent."""
    summary_table.replace_partitions(
        price_sums(quotes.filter(null_safe_isin("basdt", dates)))
    )
