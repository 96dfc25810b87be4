"""Null-safe joins and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from quotekeep.functions.conditions import all_of
from quotekeep.workspace import checkpoint_df

MAX_BROADCAST_ROWS = 500_000


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality, keeping the key columns of ``left``."""
    aliases = {column: f"_right_{column}" for column in join_keys}
    join_condition = all_of(
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``limit`` rows.

    Spark estimates an aggregate to be nearly as large as its input, so it would shuffle the other side
    of a join before learning the actual size. Above the limit, that shuffle still happens.
    """
    df = checkpoint_df(df)
    return broadcast(df) if df.count() <= limit else df
