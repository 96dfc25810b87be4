"""Deduplication and ranking of versioned rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, struct

from quotekeep.operators.sequencing import HOT_KEY_ROWS, apply_ordered_by_key


@dataclass(frozen=True)
class VersioningRule:
    """Defines the key that identifies a record and the ordering of its versions.

    The row with the highest ``version`` is the latest. Ties are broken by ``tie_breakers`` and then by
    all remaining columns, so the result never depends on arrival order. Nulls sort lowest, and null
    keys compare equal.
    """

    key: tuple[str, ...]
    version: str
    tie_breakers: tuple[str, ...] = ()

    def deciding_columns(self, df: DataFrame) -> list[str]:
        sort_columns = dict.fromkeys(
            (self.version, *self.tie_breakers, *sorted(df.columns))
        )
        return [column for column in sort_columns if column not in self.key]

    def newest_first(self, df: DataFrame) -> list[Column]:
        return [desc_nulls_last(column) for column in self.deciding_columns(df)]


def aggregate_by_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(key).agg(...)``, optimized for struct aggregates, which use sort-based aggregation.

    Spark's sort is only fast when the eight-byte sort prefix distinguishes rows. That is rarely true
    of dates or names, so a hash of the key is prepended to the grouping columns.
    """
    return df.groupBy(F.hash(*key).alias("_hash"), *key).agg(*aggregates).drop("_hash")


def newest(df: DataFrame, rule: VersioningRule, **aggregates: Column) -> DataFrame:
    """Return the latest row for each key, plus any ``aggregates`` computed over all of the key's versions.

    Partial aggregation runs before the shuffle, so each task emits one row per key regardless of how
    many it reads.
    """
    latest_row = F.max(struct(*rule.deciding_columns(df))).alias("_winner")
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    latest_df = aggregate_by_key(df, rule.key, latest_row, *extra_aggs)
    return latest_df.select("*", "_winner.*").select(*df.columns, *aggregates)


def add_version_numbers(
    df: DataFrame, rule: VersioningRule, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a consecutive ``version_no`` within each key, starting at 1 for the latest row."""
    order = rule.newest_first(df)
    ranked_df = apply_ordered_by_key(
        df,
        rule.key,
        lambda rows, key, sequencer: sequencer(rows, key, order),
        hot_key_rows,
    )
    return ranked_df.withColumnRenamed("position", "version_no")
