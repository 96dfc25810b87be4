"""Data quality checks for quote API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    lit,
    size,
    struct,
    when,
)

from quotekeep.functions.conditions import all_not_null
from quotekeep.sources.payloads import parse_payloads


def build_status_report(payloads_df: DataFrame) -> DataFrame:
    """Report each response's status and record count, to distinguish API errors from days with no data.

    ``off_date_count`` is the number of records whose date does not match the request date.
    """
    requested_date = col("asked_for")
    mismatched_dates = F.filter(
        "records.basDt", lambda record_date: ~record_date.eqNullSafe(requested_date)
    )
    parsed_df = parse_payloads(payloads_df).withColumn(
        "asked_for", date_format("request_date", "yyyyMMdd")
    )
    return parsed_df.select(
        "payload_id",
        "request_date",
        "status",
        "result_code",
        size("records").cast("long").alias("record_count"),
        size(mismatched_dates).cast("long").alias("off_date_count"),
    )


def check_paging(payloads_df: DataFrame) -> DataFrame:
    """Check that each fetch received the total record count reported by its pages.

    Duplicate pages are deduplicated, keeping the latest copy.
    """
    has_pagination = all_not_null("page_no", "total_count")
    page_version = struct(
        "fetched_at", "payload_id", "total_count", size("records").alias("records")
    )
    pages_df = (
        parse_payloads(payloads_df)
        .groupBy("fetch_id", "page_no")
        .agg(
            count("*").alias("copies"),
            F.max(when(has_pagination, page_version)).alias("page"),
        )
    )
    fetches_df = pages_df.groupBy("fetch_id").agg(
        F.sum("copies").alias("payload_count"),
        count("page").alias("page_count"),
        coalesce(F.sum("page.records"), lit(0)).alias("received"),
        F.max("page.total_count").alias("announced"),
    )
    return fetches_df.withColumn(
        "is_complete", col("received").eqNullSafe(col("announced"))
    )
