"""The warehouse table: one row per quote, partitioned by date, clustered by market and company."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quotekeep.errors import IntegrityError
from quotekeep.operators.upsert import upsert
from quotekeep.operators.versions import VersioningRule, newest
from quotekeep.schema import FIGURES, KEY, QUOTE_COLUMNS
from quotekeep.sources.table import Table

QUOTE_VERSIONS = VersioningRule(
    key=KEY, version="update_ts", tie_breakers=(*FIGURES, "modified")
)


def quote_table(spark: SparkSession, name: str, location: str | None = None) -> Table:
    """Return a table with the warehouse's partitioning and clustering."""
    return Table(
        spark, name, ("basdt",), cluster_by=("mrktctg", "itmsnm"), location=location
    )


def merge_quotes(
    warehouse: Table, quotes: DataFrame, dates: set[date | None] | None = None
) -> set[date | None]:
    """Upsert quotes, keeping the latest load per key. Pass their ``dates`` if known. Returns the rewritten dates."""
    return upsert(warehouse, quotes.select(*QUOTE_COLUMNS), QUOTE_VERSIONS, dates)


def compact_versions(versions: DataFrame, target: Table) -> DataFrame:
    """Write the latest version of each quote with its ``version_count``, and verify that the keys are unique."""
    target.overwrite(
        newest(
            versions.select(*QUOTE_COLUMNS), QUOTE_VERSIONS, version_count=count("*")
        )
    )
    compacted_df = target.read()
    require_unique_keys(compacted_df)
    return compacted_df


def require_unique_keys(quotes: DataFrame) -> None:
    """Raise ``IntegrityError`` on duplicate keys, since Parquet tables do not enforce a primary key."""
    duplicate = quotes.groupBy(*KEY).count().filter(col("count") > 1).first()
    if duplicate:
        raise IntegrityError(f"a quote is stored more than once: {duplicate.asDict()}")


def extract_market_quotes(
    warehouse: Table, market: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one market's quotes from ``start_date`` to ``end_date`` inclusive, reading only those partitions."""
    return warehouse.spark.sql(
        """
        SELECT * FROM IDENTIFIER(:table)
        WHERE mrktctg = :market AND basdt BETWEEN :first AND :last
        """,
        args={
            "table": warehouse.name,
            "market": market,
            "first": start_date,
            "last": end_date,
        },
    )


def compute_control_totals(quotes: DataFrame, *group_by: str) -> DataFrame:
    """Compute control totals per group, for reconciling two states of a table."""
    return quotes.groupBy(*group_by).agg(
        count("*").alias("row_count"),
        F.min("itmsnm").alias("first_item"),
        F.max("itmsnm").alias("last_item"),
        F.sum("clpr").alias("clpr_sum"),
        F.sum("trqu").alias("trqu_sum"),
        F.max("update_ts").alias("newest_update"),
    )
