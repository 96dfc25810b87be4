"""Upserts into a partitioned table that keep the latest row per key and rewrite only the affected partitions.

Selecting the latest row is idempotent and order-independent, so batches can be replayed, reordered
or combined with the same result. For the same reason, an interrupted merge needs no special recovery:
its staged rows are simply included in the next merge.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from quotekeep.errors import JobError
from quotekeep.operators.joins import null_safe_join
from quotekeep.operators.versions import VersioningRule, newest
from quotekeep.sources.table import Table
from quotekeep.workspace import checkpoint_df

MAX_PARTITIONS = 100_000


def get_partition_values(df: DataFrame, column: str) -> set:
    """Collect a partition column's distinct values. The result has one per directory, regardless of row count."""
    values = {row[0] for row in df.select(column).distinct().take(MAX_PARTITIONS + 1)}
    if len(values) > MAX_PARTITIONS:
        raise JobError(
            f"{column} has over {MAX_PARTITIONS} values, too many to give each a folder"
        )
    if "" in values:
        raise JobError(
            f"{column} is empty in some rows, and Spark would store them in place of those where it is null"
        )
    return values


@contextmanager
def rewriting(
    table: Table, batch: DataFrame, brought: set | None = None
) -> Iterator[tuple[set, DataFrame]]:
    """Yield the partitions affected by ``batch`` and a durable staged copy of their existing rows.

    Spark replaces partitions one at a time, so a crash can leave a partition without files. The staged
    copy is therefore dropped only after the block succeeds. Rows staged by a failed run are yielded
    along with the new copy, so a row may appear in several versions. If the batch's partition values
    are already known, pass them as ``brought`` to avoid scanning it.
    """
    partition_column = table.partition_by[0]
    staging = table.staging
    table.recover()
    affected_partitions = (
        get_partition_values(batch, partition_column) if brought is None else brought
    )
    if staging.create_if_absent(table.read().schema):
        affected_partitions = affected_partitions | get_partition_values(
            staging.read(), partition_column
        )
    staging.append(table.read_partitions(affected_partitions))
    yield affected_partitions, staging.read()
    staging.drop()


def upsert(
    table: Table, batch: DataFrame, rule: VersioningRule, brought: set | None = None
) -> set:
    """Merge ``batch`` into ``table``, creating the table if needed, and return the rewritten partitions.

    If the partition column is part of the key, only the affected partitions are read, so the cost
    scales with the batch rather than the table. Otherwise a key may be in any partition, and the
    table's key columns are scanned to find it. ``batch`` must be deterministic across reads.
    """
    if len(table.partition_by) != 1:
        raise ValueError(f"{table.name} must be partitioned by exactly one column")
    table.create_if_absent(batch.schema)
    if table.partition_by[0] not in rule.key:
        return _upsert_across_partitions(table, batch, rule)
    with rewriting(table, batch, brought) as (affected_partitions, existing_df):
        table.replace_partitions(newest(existing_df.unionByName(batch), rule))
    return affected_partitions


def append_new_rows(
    table: Table,
    batch: DataFrame,
    key_columns: Sequence[str] | None = None,
    partitions: Collection | None = None,
) -> None:
    """Deduplicate ``batch`` and append the rows not already in ``table``. Replaying a batch is a no-op.

    Rows are matched on ``key_columns``, which defaults to all columns. These must include the partition
    column, since only the batch's partitions are checked. If a set of partitions covering the batch is
    already known, pass it as ``partitions`` to avoid scanning the batch.
    """
    partition_column, key_columns = table.partition_by[0], list(
        key_columns or batch.columns
    )
    if partition_column not in key_columns:
        raise ValueError(
            f"the identity of a row must include the partition column {partition_column}"
        )
    table.create_if_absent(batch.schema)
    table.recover()
    partitions = (
        get_partition_values(batch, partition_column)
        if partitions is None
        else partitions
    )
    if not partitions:
        return

    existing_keys = table.read_partitions(partitions).select(
        *key_columns, lit(True).alias("_known")
    )
    value_aggs = (
        F.max(name).alias(name) for name in batch.columns if name not in key_columns
    )
    # A single aggregation removes both duplicates within the batch and rows already in the table.
    grouped = batch.unionByName(existing_keys, allowMissingColumns=True).groupBy(
        *key_columns
    )
    table.append(
        grouped.agg(F.max("_known").alias("_known"), *value_aggs)
        .filter(isnull("_known"))
        .drop("_known")
    )


def _upsert_across_partitions(
    table: Table, batch: DataFrame, rule: VersioningRule
) -> set:
    table.recover()
    if table.staging.create_if_absent(table.read().schema):
        # Keys staged by an interrupted merge may have already changed partition, so look them up too.
        batch = batch.unionByName(table.staging.read())
    updates_df = checkpoint_df(newest(batch, rule))
    matched_df = null_safe_join(
        table.read(), updates_df.select(*rule.key), rule.key, "semi"
    )
    with rewriting(table, updates_df.unionByName(matched_df)) as (
        affected_partitions,
        existing_df,
    ):
        merged_df = newest(existing_df.unionByName(updates_df), rule)
        table.replace_partitions(merged_df)
        table.empty_partitions(
            affected_partitions - get_partition_values(merged_df, table.partition_by[0])
        )
    return affected_partitions
