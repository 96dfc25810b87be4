"""Scalability tests covering physical plans, data skew and safe task retries."""

import re
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    spark_partition_id,
    xxhash64,
)

from quotekeep.jobs.intake import flag_bad_fields
from quotekeep.jobs.runs import backfill
from quotekeep.operators.joins import broadcast_if_small
from quotekeep.operators.upsert import upsert
from quotekeep.operators.versions import VersioningRule, newest, add_version_numbers
from quotekeep.plans import analytics, jobs, quality
from quotekeep.plans.common import read_fetch_runs, raw_records, read_staged_quotes
from quotekeep.schema import QUOTE_SCHEMA
from quotekeep.session import create_local_df
from quotekeep.sources import csv_files
from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.payloads import parse_payloads
from quotekeep.sources.spreading import repartition_if_small
from quotekeep.sources.table import Table
from quotekeep.streaming.replay import build_arrival_filters
from quotekeep.warehouse.quotes import QUOTE_VERSIONS
from quotekeep.warehouse.records import filter_records_by_runs
from quotekeep.workspace import (
    Workspace,
    checkpoint_df,
    get_shared_folder,
    stored,
    temporary_workspaces,
)
from tests.building import (
    RAW_HEADER,
    files_by_partition,
    create_df,
    make_landed_file,
    local_path,
    make_api_record,
)

# The JVM interprets methods larger than this instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        row["count"]
        for row in df.select(spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(counts) / sum(counts)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, typical_folder, plan_of
):
    _, before_shuffle = plan_of(
        newest(read_staged_quotes(spark, typical_folder), QUOTE_VERSIONS)
    ).split("Exchange")
    assert "partial_max" in before_shuffle


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (jobs.typed_projection, 0),
        (quality.quote_rule_violations, 0),
        (analytics.moving_averages, 1),
        (analytics.rolling_volatility, 1),
        (analytics.max_drawdown, 1),
        (analytics.split_adjusted_close, 1),
        (analytics.exponential_averages, 1),
        (analytics.period_bars, 1),
        (analytics.daily_top_movers, 1),
    ],
)
def test_queries_have_no_unnecessary_shuffles(
    spark, typical_folder, plan_of, query, shuffles
):
    assert (
        len(re.findall(r"\bExchange", plan_of(query(spark, typical_folder))))
        == shuffles
    )


@pytest.mark.parametrize("row_count, is_broadcast", [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, configure, plan_of, row_count, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(row_count), limit=10), "id"
    )
    assert ("Broadcast" in plan_of(joined_df), joined_df.count()) == (
        is_broadcast,
        row_count,
    )


def test_parser_codegen_stays_within_jit_limit(
    spark, typical_folder, configure, plan_of
):
    configure("spark.sql.adaptive.enabled", "false")
    for df in (
        jobs.typed_projection(spark, typical_folder),
        flag_bad_fields(raw_records(spark, typical_folder)).filter("bad_fields = ''"),
        csv_files.parse_lines_by_position(
            read_dataset(spark, typical_folder, "staged_files"), QUOTE_SCHEMA, "**.csv"
        ),
        quality.descriptor_conformance(spark, typical_folder),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            <= JIT_LIMIT_BYTES
        )


def test_run_id_filter_is_pushed_down(spark, typical_folder, plan_of):
    runs_df = read_fetch_runs(spark, typical_folder).filter(
        col("run_date") == date(2023, 9, 14)
    )
    plan = plan_of(filter_records_by_runs(raw_records(spark, typical_folder), runs_df))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(run_id", plan)


@pytest.mark.parametrize("run_count", [0, 3, 1500])
def test_filter_records_by_runs_handles_any_run_count(spark, run_count):
    records_df = spark.range(-5, 2000).toDF("run_id")
    runs_df = spark.range(run_count).toDF("run_id")
    assert sorted(
        row.run_id for row in filter_records_by_runs(records_df, runs_df).collect()
    ) == list(range(run_count))


def test_payloads_in_single_row_group_are_parsed_in_parallel(spark, typical_folder):
    assert (
        max_partition_fraction(
            parse_payloads(read_dataset(spark, typical_folder, "api_payloads"))
        )
        < 0.3
    )


def test_single_large_file_is_parsed_in_parallel(spark):
    body = RAW_HEADER + ("\n" + ",".join(make_api_record().values())) * 100_000
    lines_df = csv_files.parse_lines_by_header(
        create_df(spark, "raw_files", [make_landed_file(1, "a.csv", body)])
    )
    assert max_partition_fraction(lines_df) < 0.35
    assert lines_df.agg(count_distinct("line_no"), count("reject_reason")).first() == (
        100_000,
        0,
    )


def test_input_with_enough_partitions_is_not_shuffled(spark, plan_of):
    assert "Exchange" not in plan_of(
        repartition_if_small(spark.range(100, numPartitions=9), "id")
    )


def test_version_numbering_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(200_000).select(
        lit("hot").alias("key"), col("id").alias("version")
    )
    numbered_df = checkpoint_df(
        add_version_numbers(df, VersioningRule(("key",), "version"))
    )
    assert max_partition_fraction(numbered_df) < 0.5
    assert numbered_df.filter("version + version_no = 200000").count() == 200_000


def test_skewed_partition_is_written_by_multiple_tasks(spark, workspace, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    table = Table(spark, workspace.table_name("skewed"), ("day",))
    table.append(
        spark.range(200_000, numPartitions=8).select(
            xxhash64("id").alias("id"), lit(1).alias("day")
        )
    )
    assert len(files_by_partition(table)["day=1"]) >= 4


def test_task_retries_do_not_lose_or_duplicate_rows(spark, workspace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    df = spark.range(1000, numPartitions=2).select(
        "id", lit(1).alias("version"), (col("id") % 3).alias("day")
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    append_table = Table(spark, workspace.table_name("log"))
    upsert_table = Table(spark, workspace.table_name("days"), ("day",))
    append_table.append(flaky_df)
    upsert(upsert_table, flaky_df, VersioningRule(("day", "id"), "version"))
    assert (
        sorted(append_table.read().collect())
        == sorted(upsert_table.read().collect())
        == df.collect()
    )


def test_intermediate_data_is_stored_in_shared_folder(spark):
    shared_folder = local_path(get_shared_folder(spark))
    assert local_path(Workspace(spark).folder).is_relative_to(shared_folder)
    assert local_path(spark.sparkContext.getCheckpointDir()).is_relative_to(
        shared_folder
    )


def test_temporary_workspaces_removes_only_those_created_in_context(spark, workspace):
    spark.range(1).write.parquet(workspace.path("kept"))
    with temporary_workspaces():
        temp_workspace = Workspace(spark)
        Table(spark, temp_workspace.table_name("rows")).append(spark.range(1))
    assert not local_path(
        temp_workspace.folder
    ).exists() and not spark.catalog.databaseExists(temp_workspace.name)
    assert local_path(workspace.path("kept")).exists()


def test_backfill_scans_records_twice(spark, typical_folder, warehouse):
    records_df = raw_records(spark, typical_folder)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    backfill(
        warehouse,
        records_df.mapInArrow(count_rows, records_df.schema),
        read_fetch_runs(spark, typical_folder),
        ["20230914"],
    )
    assert rows_scanned.value == 2 * records_df.count()


def test_backfill_replay_scans_records_once_and_merges_twice(
    spark, typical_folder, monkeypatch
):
    records_df = raw_records(spark, typical_folder)
    rows_scanned = spark.sparkContext.accumulator(0)
    original_replace_partitions = Table.replace_partitions
    counts_after_write = []

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def spy_replace_partitions(table, df):
        original_replace_partitions(table, df)
        counts_after_write.append(table.read().count())

    monkeypatch.setattr(
        jobs,
        "raw_records",
        lambda *_: records_df.mapInArrow(count_rows, records_df.schema),
    )
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    merged_df = jobs.backfill_replay(spark, typical_folder)
    assert counts_after_write == [merged_df.count()] * 2
    assert rows_scanned.value == records_df.count()


def test_arrival_range_filter_is_pushed_down(spark, plan_of):
    archive_df = stored(spark.range(900))
    middle_batch_df = archive_df.filter(build_arrival_filters(archive_df, "id", 3)[1])
    assert "GreaterThan(id,299), LessThanOrEqual(id,599)" in plan_of(
        middle_batch_df, "formatted"
    )


@pytest.mark.parametrize(
    "arrivals", [[], [None, None], [5, 5, 5], [None, 1, 2, 2, 3, 4, 5]]
)
@pytest.mark.parametrize("deliveries", [1, 3])
def test_arrival_filters_cover_each_row_once_in_order(spark, arrivals, deliveries):
    df = create_local_df(spark, [(arrival,) for arrival in arrivals], "arrival long")
    filters = build_arrival_filters(df, "arrival", deliveries)
    assert len(filters) == deliveries
    assert [
        row["arrival"]
        for condition in filters
        for row in df.filter(condition).collect()
    ] == arrivals
