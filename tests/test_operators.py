"""Tests for the generic operators, checked against plain Python reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import asc, col

from quotekeep.errors import JobError
from quotekeep.operators.components import connected_components
from quotekeep.operators.reductions import sum_over_partitions
from quotekeep.operators.sequencing import sequence_by_slices, sequence_by_window
from quotekeep.operators.upsert import append_new_rows, upsert
from quotekeep.operators.versions import VersioningRule, newest, add_version_numbers
from quotekeep.plans import warehouse_sql
from quotekeep.plans.common import history, read_staged_quotes
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.warehouse.history import union_versions, build_revision_intervals
from quotekeep.warehouse.quotes import QUOTE_VERSIONS
from tests.comparing import assert_same_rows, assert_same_table, run_sql

SCHEMA = "name string, version int, amount int, shelf int"


def random_rows(seed: int, count: int) -> list[tuple]:
    choice = random.Random(seed).choice
    return [
        (choice([None, *"abc"]), *(choice([None, 1, 2, 3]) for _ in range(3)))
        for _ in range(count)
    ]


def nulls_lowest(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def winners(rows: list[tuple], key: tuple[str, ...]) -> list[tuple]:
    return list(
        {
            (row[0], row[3])[: len(key)]: row for row in sorted(rows, key=nulls_lowest)
        }.values()
    )


@pytest.mark.parametrize(
    "key", [("name", "shelf"), ("name",)], ids=["keys stay", "keys move"]
)
@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 0, 2, 1, 0)], ids=["once each", "shuffled and replayed"]
)
def test_upserts_in_any_order_match_a_single_full_merge(spark, workspace, key, order):
    batches = [random_rows(seed, 9) for seed in range(3)]
    table = Table(spark, workspace.table_name("stock"), ("shelf",))
    for batch_index in order:
        upsert(
            table,
            create_local_df(spark, batches[batch_index], SCHEMA),
            VersioningRule(key, "version"),
        )
    assert_same_rows(table.read().collect(), winners(sum(batches, []), key))


@pytest.mark.parametrize(
    "key", [("name", "shelf"), ("name",)], ids=["keys stay", "keys move"]
)
def test_upsert_recovers_rows_lost_in_a_failed_partition_overwrite(
    spark, workspace, monkeypatch, key
):
    table = Table(spark, workspace.table_name("stock"), ("shelf",))
    rule = VersioningRule(key, "version")
    existing_rows = [("a", 1, 0, 1), ("b", 1, 0, 1), ("c", 1, 0, 3)]
    failed_batch = [("a", 2, 0, 2), ("b", 0, 0, 1)]
    next_batch = [("d", 1, 0, 4)]
    upsert(table, create_local_df(spark, existing_rows, SCHEMA), rule)
    original_replace = Table.replace_partitions

    def replace_then_fail(self, rows, **options):
        original_replace(self, rows, **options)
        self.empty_partitions([1])
        raise RuntimeError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(Table, "replace_partitions", replace_then_fail)
        upsert(table, create_local_df(spark, failed_batch, SCHEMA), rule)
    upsert(table, create_local_df(spark, next_batch, SCHEMA), rule)
    assert_same_rows(
        table.read().collect(), winners(existing_rows + failed_batch + next_batch, key)
    )
    assert not table.staging.exists()


def test_empty_partition_value_cannot_overwrite_the_null_partition(spark, workspace):
    table = Table(spark, workspace.table_name("stock"), ("name",))
    rule = VersioningRule(("name",), "version")
    upsert(table, create_local_df(spark, [(None, 1, 1, 1)], SCHEMA), rule)
    with pytest.raises(JobError, match="name is empty"):
        upsert(table, create_local_df(spark, [("", 2, 2, 2)], SCHEMA), rule)
    assert table.read().collect() == [(1, 1, 1, None)]


def test_tie_breaking_does_not_depend_on_partitioning(spark):
    df = create_local_df(spark, random_rows(0, 200), SCHEMA)
    rule = VersioningRule(("name",), "version")
    assert_same_rows(
        newest(df.coalesce(1), rule).collect(),
        newest(df.repartition(7), rule).collect(),
    )


def test_append_new_rows_skips_duplicates(spark, workspace):
    table = Table(spark, workspace.table_name("log"), ("shelf",))
    for seed in (0, 1, 0):
        append_new_rows(table, create_local_df(spark, random_rows(seed, 100), SCHEMA))
    assert_same_rows(
        table.read().collect(), {*random_rows(0, 100), *random_rows(1, 100)}
    )


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that a single key's rows can span several partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("sequence", [sequence_by_window, sequence_by_slices])
def test_sequencing_adds_row_number_lag_and_lead(spark, many_slices, sequence):
    rows = [row[:3] for row in random_rows(0, 150)] + [("a", 2, 2)] * 150
    expected = []
    for _, group in groupby(sorted(rows, key=nulls_lowest), key=lambda row: row[0]):
        group = list(group)
        amounts = [None, *(row[2] for row in group), None]
        expected += [
            (*row, row_number, amounts[row_number - 1], amounts[row_number + 1])
            for row_number, row in enumerate(group, 1)
        ]
    input_df = create_local_df(spark, rows, "name string, version int, amount int")
    assert_same_rows(
        sequence(
            input_df, ["name"], [asc("version"), asc("amount")], "amount"
        ).collect(),
        expected,
    )


def test_hot_key_versions_and_revisions_match_sql(spark, many_slices, folder):
    versions_df = union_versions(
        history(spark, folder), read_staged_quotes(spark, folder)
    )
    numbered_df = add_version_numbers(versions_df, QUOTE_VERSIONS, hot_key_rows=3)
    assert_same_table(
        numbered_df.toArrow(), run_sql(warehouse_sql.RANK_VERSIONS, folder)
    )
    revisions_df = build_revision_intervals(versions_df, hot_key_rows=3)
    assert_same_table(
        revisions_df.toArrow(), run_sql(warehouse_sql.QUOTE_REVISION_INTERVALS, folder)
    )


def test_all_versions_are_numbered_when_hot_key_limit_is_exceeded(spark):
    df = spark.range(4500).select(
        (col("id") % 1500).alias("key"), col("id").alias("version")
    )
    numbered_df = add_version_numbers(
        df, VersioningRule(("key",), "version"), hot_key_rows=2
    )
    assert_same_rows(
        numbered_df.collect(), [(i % 1500, i, 3 - i // 1500) for i in range(4500)]
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, node) for node in range(1000, 1600)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            create_local_df(spark, edges, "one int, other int")
        ).collect(),
        expected,
    )


def test_arrays_are_summed_across_all_partitions(spark):
    def histogram(batches):
        return sum(
            (np.bincount(batch["id"], minlength=10_000) for batch in batches),
            np.zeros(10_000),
        )

    assert (
        sum_over_partitions(spark.range(10_000, numPartitions=5), histogram, (100, 100))
        == 1
    ).all()
