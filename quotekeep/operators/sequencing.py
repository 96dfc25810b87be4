"""Skew-aware row numbers and lag/lead values per key, including keys too large for one task.

A window sends all rows of a key to one task, which works well for regular keys. Hot keys are instead
range-partitioned into ordered slices, each with its own window. A summary with one row per slice then
supplies each slice's row offset and the boundary values of the adjacent slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from quotekeep.functions.conditions import null_safe_isin
from quotekeep.operators.joins import null_safe_join
from quotekeep.workspace import checkpoint_df

HOT_KEY_ROWS = 100_000
_FINGERPRINT_COLUMN = "_fingerprint"
_MAX_LISTED_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100

Sequencer = Callable[..., DataFrame]


def apply_ordered_by_key(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame, Sequence[str], Sequencer], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply ``transform(rows, key, sequencer)`` to regular and hot keys separately, with a suitable sequencer.

    Both sequencers are exact, so the choice affects only performance. If there are too many hot keys to collect,
    all rows use ``sequence_by_slices``. The key passed to ``transform`` is prefixed with a hash to speed up sorting.
    """
    rows = rows.withColumn(_FINGERPRINT_COLUMN, xxhash64(*key))
    key = (_FINGERPRINT_COLUMN, *key)
    hot_keys = _find_frequent_values(rows, _FINGERPRINT_COLUMN, hot_key_rows).take(
        _MAX_LISTED_KEYS + 1
    )
    if len(hot_keys) > _MAX_LISTED_KEYS:
        return transform(rows, key, sequence_by_slices).drop(_FINGERPRINT_COLUMN)

    is_hot = null_safe_isin(
        _FINGERPRINT_COLUMN, {row[_FINGERPRINT_COLUMN] for row in hot_keys}
    )
    # Repartition once so that all windows and aggregations in ``transform`` share a single shuffle.
    result = transform(
        rows.filter(~is_hot).repartition(_FINGERPRINT_COLUMN), key, sequence_by_window
    )
    if hot_keys:
        result = result.unionByName(
            transform(rows.filter(is_hot), key, sequence_by_slices)
        )
    return result.drop(_FINGERPRINT_COLUMN)


def sequence_by_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and, if ``value`` is given, its lag (``previous``) and lead (``following``)."""
    window = Window.partitionBy(*key).orderBy(*order)
    new_columns = {"position": row_number().over(window).cast("long")}
    if value:
        new_columns |= {
            "previous": lag(value).over(window),
            "following": lead(value).over(window),
        }
    return rows.withColumns(new_columns)


def sequence_by_slices(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
) -> DataFrame:
    """Compute the same result as ``sequence_by_window``, range-partitioning each key across many tasks."""
    # The source partition ID lets identical rows span slices. Range bounds are sampled, so checkpoint to fix them.
    sliced_df = checkpoint_df(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*key, *order, "_origin")
        .withColumn("_slice", spark_partition_id())
    )
    slice_key = (*key, "_slice")
    sequenced_df = sequence_by_window(sliced_df, slice_key, order, value)

    window = Window.partitionBy(*key).orderBy("_slice")
    position = col("position")
    slice_size = col("_size")
    aggregates = [count("*").alias("_size")]
    boundary_columns = {"_before": F.sum(slice_size).over(window) - slice_size}
    global_columns = {"position": position + col("_before")}
    if value:
        aggregates += [
            min_by(value, position).alias("_first"),
            max_by(value, position).alias("_last"),
        ]
        boundary_columns |= {
            "_left": lag("_last").over(window),
            "_right": lead("_first").over(window),
        }
        global_columns |= {
            "previous": when(position == 1, col("_left")).otherwise(col("previous")),
            "following": when(position == slice_size, col("_right")).otherwise(
                col("following")
            ),
        }
    summary_df = (
        sequenced_df.groupBy(*slice_key).agg(*aggregates).withColumns(boundary_columns)
    )
    joined_df = null_safe_join(sequenced_df, summary_df, slice_key, "inner")
    return joined_df.withColumns(global_columns).select(
        *rows.drop(*global_columns).columns, *global_columns
    )


def _find_frequent_values(rows: DataFrame, column: str, threshold: int) -> DataFrame:
    """Return the values that occur more than about ``threshold`` times, sampling to avoid a full shuffle."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample_counts = rows.sample(fraction, seed=0).groupBy(column).count()
    return sample_counts.filter(col("count") > fraction * threshold)
