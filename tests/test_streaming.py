"""Streaming queries must produce the same result after micro-batch replays and mid-run failures."""

import pytest
from pyspark.errors import StreamingQueryException

from quotekeep.plans import named_queries, streams, streams_sql
from quotekeep.schema import QUOTE_SCHEMA
from quotekeep.streaming import live_tables
from quotekeep.streaming.runner import Runner
from tests.building import files_by_partition, make_quote, quotes
from tests.comparing import assert_same_table, run_sql

STREAMING_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == streams.__name__
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_folder, monkeypatch, name
):
    processed_batch_ids = []
    original_start = Runner.start

    def start_and_fail_once(runner, stream, handle, **options):
        def fail_after_write(batch_df, batch_id):
            handle(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("a failure made up for the test")

        if not processed_batch_ids:
            with pytest.raises(StreamingQueryException, match="made up"):
                original_start(
                    runner, stream, fail_after_write, **options
                ).awaitTermination()
        return original_start(runner, stream, fail_after_write, **options)

    monkeypatch.setattr(Runner, "start", start_and_fail_once)
    result_df = getattr(streams, name)(spark, awkward_folder)
    assert processed_batch_ids == [0, 1, 1, 2]
    assert_same_table(
        result_df.toArrow(), run_sql(getattr(streams_sql, name.upper()), awkward_folder)
    )


def test_batch_recomputes_only_affected_items_and_bucket(spark, workspace, monkeypatch):
    monkeypatch.setattr(live_tables, "BUCKET_ITEMS", 100)
    snapshot = live_tables.snapshot_table(spark, workspace.table_name("snapshot"))
    input_path = workspace.path("inbox")

    def ingest_batch(rows, expected_items):
        quotes(spark, *rows).write.mode("append").parquet(input_path)
        stream_df = spark.readStream.schema(QUOTE_SCHEMA).parquet(input_path)
        runner = Runner(workspace.path("progress"))
        live_tables.keep_snapshot(
            stream_df, snapshot, expected_items, runner
        ).awaitTermination()
        return files_by_partition(snapshot)

    files_before = ingest_batch([make_quote(itmsnm=str(i)) for i in range(450)], 450)
    input_counts = []
    original_snapshot_rows = live_tables._snapshot_rows
    monkeypatch.setattr(
        live_tables,
        "_snapshot_rows",
        lambda df: input_counts.append(df.count()) or original_snapshot_rows(df),
    )
    files_after = ingest_batch([make_quote(itmsnm="7", clpr=200)], 0)
    assert (
        max(input_counts) == 2
        and sum(files_after[bucket] == files_before[bucket] for bucket in files_before)
        == 4
    )
    assert snapshot.read().selectExpr("count(*)", "sum(clpr)").first() == (450, 45_100)
