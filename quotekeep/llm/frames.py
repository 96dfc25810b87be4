"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from quotekeep.llm.bloom import USEFUL_KEYS, split_by_bloom_filter
from quotekeep.workspace import stored

BROADCAST_BYTES = 32 << 20
# Estimated size of a row in a broadcast hash table, excluding its arrays and strings.
ROW_BYTES = 96


def broadcast_if_small(rows: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint to materialized ``rows`` if their estimated size is at most ``BROADCAST_BYTES``.

    ``extra_bytes`` is the size of a row's arrays and strings. Larger DataFrames fall back to a shuffle join.
    """
    _, size_bytes = _estimate_count_and_bytes(rows, extra_bytes)
    return broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def matching(
    rows: DataFrame, lookup_df: DataFrame, key: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Inner join ``rows`` to a materialized ``lookup_df`` that is unique on ``key``, shuffling few unmatched rows."""
    lookup_df, candidates_df, _ = _prefilter_for_join(rows, lookup_df, key, extra_bytes)
    return candidates_df.join(
        lookup_df, key, "semi" if lookup_df.columns == [key] else "inner"
    )


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once. Counts are pre-aggregated map-side; only keys shuffle."""
    duplicate_keys_df = stored(
        rows.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    return matching(rows, duplicate_keys_df, key)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def join_document_lookup(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]] = lambda lookup_row: {},
    keep: Callable[[Column], Column] = lambda lookup_row: lit(True),
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Left join each document's ``key`` to the first column of materialized ``lookup_df``, then filter and add columns.

    ``keep`` and ``columns`` receive the matching lookup row as a struct, or null if there is no match. The
    lookup columns stay nested in that struct, so their names cannot collide with the document columns.
    """
    struct_name, key_name = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("facts", "key")
    )
    lookup_row = col(struct_name)
    # Precompute the join key so that the text is shuffled only if the result needs it.
    keyed_df = docs.withColumn(key_name, key)
    lookup_struct = struct(*lookup_df.columns).alias(struct_name)
    lookup_df, candidates_df, unmatched_df = _prefilter_for_join(
        keyed_df, lookup_df.withColumn(key_name, lookup_df[0]), key_name, extra_bytes
    )
    joined_df = candidates_df.join(
        lookup_df.select(key_name, lookup_struct), key_name, "left"
    ).drop(key_name)
    if unmatched_df is not None:
        joined_df = joined_df.union(
            unmatched_df.drop(key_name).withColumn(struct_name, lit(None))
        )
    return (
        joined_df.filter(keep(lookup_row))
        .withColumns(dict(columns(lookup_row)))
        .drop(struct_name)
    )


def _estimate_count_and_bytes(
    rows: DataFrame, extra_bytes: Column | int
) -> tuple[int, int]:
    return rows.agg(
        count("*"), zeroifnull(F.sum(ROW_BYTES + zeroifnull(lit(extra_bytes))))
    ).first()


def _prefilter_for_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, extra_bytes: Column | int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Choose a join strategy and return the lookup table, the candidate rows, and the rows that skip the join, if any.

    A small lookup table is broadcast, so no rows are shuffled. For a larger one only a Bloom filter is broadcast,
    and the rows it rejects skip the shuffle. If the filter would be saturated, all rows are shuffled.
    """
    row_count, size_bytes = _estimate_count_and_bytes(lookup_df, extra_bytes)
    if size_bytes <= BROADCAST_BYTES:
        return broadcast(lookup_df), rows, None
    if row_count <= USEFUL_KEYS:
        return lookup_df, *split_by_bloom_filter(rows, lookup_df, key, row_count)
    return lookup_df, rows, None
