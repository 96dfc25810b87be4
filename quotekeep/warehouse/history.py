"""Quote history: point-in-time queries, the change feed of a merge, and revision intervals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, greatest, isnotnull, struct, when

from quotekeep.functions.clock import market_time_literal
from quotekeep.functions.conditions import null_safe_isin, concat_true_condition_names
from quotekeep.operators.sequencing import HOT_KEY_ROWS, Sequencer, apply_ordered_by_key
from quotekeep.operators.upsert import get_partition_values
from quotekeep.operators.versions import aggregate_by_key, newest
from quotekeep.schema import FIGURES, KEY, QUOTE_COLUMNS
from quotekeep.warehouse.quotes import QUOTE_VERSIONS


def union_versions(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Union existing and staged rows, keeping only the warehouse columns."""
    return existing_df.select(*QUOTE_COLUMNS).union(staged_df.select(*QUOTE_COLUMNS))


def get_quotes_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each quote known at ``as_of``, ignoring later corrections."""
    return newest(
        versions.filter(col("update_ts") <= market_time_literal(as_of)), QUOTE_VERSIONS
    )


def build_change_feed(existing_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the change that a merge would make for each staged key.

    ``change_kind`` is ``insert`` for a new key, ``update`` if values change (listed in ``changed_columns``),
    ``restamp`` if only timestamps change, and ``none`` if the existing row is kept.
    """
    existing_df = existing_df.filter(
        null_safe_isin("basdt", get_partition_values(staged_df, "basdt"))
    )
    version = struct(*QUOTE_VERSIONS.deciding_columns(existing_df))
    combined_df = existing_df.select(*KEY, version.alias("old")).unionByName(
        staged_df.select(*KEY, version.alias("offered")), allowMissingColumns=True
    )
    per_key_df = (
        aggregate_by_key(
            combined_df,
            KEY,
            F.max("old").alias("old"),
            F.max("offered").alias("offered"),
        )
        .filter(isnotnull("offered"))
        .withColumn("new", greatest("old", "offered"))
    )
    old, new = col("old"), col("new")
    changed_columns = concat_true_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in FIGURES}
    )
    change_kind = (
        when(old.isNull(), "insert")
        .when(changed_columns != "", "update")
        .when(old != new, "restamp")
        .otherwise("none")
    )
    return per_key_df.select(
        *KEY,
        change_kind.alias("change_kind"),
        when(old.isNull(), "").otherwise(changed_columns).alias("changed_columns"),
        old["clpr"].alias("old_clpr"),
        new["clpr"].alias("new_clpr"),
        new["update_ts"].alias("update_ts"),
    )


def build_revision_intervals(
    versions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each quote, with ``valid_from`` and ``valid_to`` for every revision.

    A reload with unchanged values does not start a new revision. The current revision has a null ``valid_to``.
    """
    timestamped_df = versions.filter(isnotnull("update_ts")).select(
        *KEY, "update_ts", *FIGURES
    )
    return apply_ordered_by_key(timestamped_df, KEY, _compute_revisions, hot_key_rows)


def _compute_revisions(
    versions: DataFrame, key: Sequence[str], sequence: Sequencer
) -> DataFrame:
    order_by = [asc("update_ts")]
    loads_df = versions.groupBy(*key, "update_ts").agg(
        F.max(struct(*FIGURES)).alias("figures")
    )
    changes_df = sequence(loads_df, key, order_by, "figures").filter(
        ~col("figures").eqNullSafe(col("previous"))
    )
    return sequence(
        changes_df.select(*loads_df.columns), key, order_by, "update_ts"
    ).select(
        *KEY,
        col("position").alias("revision_no"),
        "figures.*",
        col("update_ts").alias("valid_from"),
        col("following").alias("valid_to"),
    )
