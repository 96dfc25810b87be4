"""Ingestion streams for API responses, staged quotes, and a log of distinct versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from quotekeep.operators.upsert import append_new_rows
from quotekeep.schema import QUOTE_COLUMNS
from quotekeep.session import cached
from quotekeep.sources.payloads import (
    parse_payloads,
    explode_payload_records,
    get_payloads_without_records,
)
from quotekeep.sources.table import Table
from quotekeep.streaming.runner import Runner
from quotekeep.warehouse.quotes import merge_quotes
from quotekeep.warehouse.records import typed_quotes

BATCH_COLUMN = "batch_no"


def record_table(spark: SparkSession, name: str, location: str | None = None) -> Table:
    """Return a table for ingested records, partitioned by date and then by micro-batch ID."""
    return Table(spark, name, ("basdt", BATCH_COLUMN), ("mrktctg", "itmsnm"), location)


def reject_table(spark: SparkSession, name: str, location: str | None = None) -> Table:
    """Return a table for payloads that yielded no records."""
    return Table(spark, name, (BATCH_COLUMN,), location=location)


def ingest_payloads(
    payloads: DataFrame, records: Table, rejects: Table, runner: Runner
) -> StreamingQuery:
    """Append each payload's typed records exactly once, and write payloads without records to ``rejects``.

    Each micro-batch writes its own partitions, so a replay overwrites them and creates no duplicates. The
    tables are tied to one checkpoint location, because a new one would restart batch IDs at 0.
    """
    if any(BATCH_COLUMN not in table.partition_by for table in (records, rejects)):
        raise ValueError(f"both tables must be partitioned by {BATCH_COLUMN}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumns(
            {BATCH_COLUMN: lit(batch_id).cast("long"), "refused_body": col("body")}
        )
        rejected_body = when(col("status") != "ok", col("refused_body"))
        with cached(
            parse_payloads(tagged_df).withColumn("refused_body", rejected_body)
        ) as parsed_df:
            records_df = explode_payload_records(
                parsed_df, "payload_id", "fetched_at", BATCH_COLUMN
            )
            records.replace_partitions(
                typed_quotes(records_df, col("fetched_at"), "payload_id", BATCH_COLUMN)
            )
            rejects.replace_partitions(get_payloads_without_records(parsed_df))

    return runner.start(payloads, process_batch)


def keep_merged(quotes: DataFrame, warehouse: Table, runner: Runner) -> StreamingQuery:
    """Upsert each micro-batch into the warehouse. An older version never replaces a newer one."""
    return runner.start(quotes, lambda batch_df, _: merge_quotes(warehouse, batch_df))


def log_distinct_versions(
    quotes: DataFrame, log: Table, runner: Runner
) -> StreamingQuery:
    """Append each distinct row once, no matter how late its duplicates arrive."""
    return runner.start(
        quotes.select(*QUOTE_COLUMNS),
        lambda batch_df, _: append_new_rows(log, batch_df),
    )
