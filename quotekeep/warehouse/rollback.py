"""Roll back faulty loads that were already merged into the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from quotekeep.functions.conditions import null_safe_isin
from quotekeep.operators.joins import null_safe_join
from quotekeep.operators.upsert import get_partition_values
from quotekeep.operators.versions import newest
from quotekeep.schema import KEY, QUOTE_COLUMNS
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.warehouse.history import union_versions
from quotekeep.warehouse.quotes import QUOTE_VERSIONS, merge_quotes
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.workspace import checkpoint_df


def merge_with_snapshot(warehouse: Table, loads: DataFrame, snapshot: Table) -> None:
    """Snapshot the date partitions that ``loads`` affects, then merge. Other partitions are unchanged.

    Each merge needs its own ``snapshot`` table. A retry keeps the snapshot taken by the first attempt.
    """
    # Loading only new dates gives an empty snapshot, so a marker is needed to tell it from a missing one.
    marker_table = snapshot.companion("seal")
    marker_df = create_local_df(warehouse.spark, [(True,)], "complete boolean")
    if (
        not marker_table.create_if_absent(marker_df.schema)
        or marker_table.read().isEmpty()
    ):
        StagedMerge(warehouse).finish()
        snapshot.overwrite(
            warehouse.read_partitions(get_partition_values(loads, "basdt"))
        )
        marker_table.append(marker_df)
    merge_quotes(warehouse, loads)


def roll_back_loads(
    warehouse: Table, snapshot: DataFrame, loads: DataFrame, is_faulty: Column
) -> DataFrame:
    """Restore the warehouse to the result of merging ``loads`` into ``snapshot`` without the faulty rows.

    Only quotes whose current row is faulty are changed, so later merges are preserved. Returns one row
    per changed quote: ``restored`` to an earlier version, or ``removed`` if it has none.
    """
    StagedMerge(warehouse).finish()
    faulty_df = loads.filter(is_faulty).select(*QUOTE_COLUMNS)
    dates = get_partition_values(faulty_df, "basdt")
    valid_df = union_versions(snapshot, loads.filter(~is_faulty.eqNullSafe(True)))
    latest_valid_df = newest(
        valid_df.filter(null_safe_isin("basdt", dates)), QUOTE_VERSIONS
    )
    affected_df = null_safe_join(
        warehouse.read_partitions(dates), faulty_df.distinct(), QUOTE_COLUMNS, "semi"
    )

    row_struct = struct(*QUOTE_COLUMNS)
    before_after_df = null_safe_join(
        affected_df.select(*KEY, row_struct.alias("before")),
        latest_valid_df.select(*KEY, row_struct.alias("after")),
        KEY,
        "left",
    )
    changes_df = checkpoint_df(
        before_after_df.filter(~col("before").eqNullSafe(col("after")))
    )
    _apply_rollback(warehouse, changes_df)
    return changes_df.select(
        *KEY,
        when(isnull("after"), "removed").otherwise("restored").alias("outcome"),
        col("before.clpr").alias("withdrawn_clpr"),
        "after.clpr",
        "after.update_ts",
    )


def _apply_rollback(warehouse: Table, changes_df: DataFrame) -> None:
    dates = get_partition_values(changes_df, "basdt")
    unchanged_df = null_safe_join(
        warehouse.read_partitions(dates), changes_df.select(*KEY), KEY, "anti"
    )
    restored_df = changes_df.filter(isnotnull("after")).select("after.*")
    warehouse.rewrite_partitions(dates, unchanged_df.unionByName(restored_df))
