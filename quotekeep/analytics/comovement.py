"""Return comovement: pairwise correlations of the most traded companies, and common factor loadings."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from quotekeep.analytics.series import (
    collect_item_arrays,
    compute_daily_returns,
    build_trading_calendar,
)
from quotekeep.errors import JobError
from quotekeep.functions.matrices import scattered
from quotekeep.operators.reductions import sum_over_partitions
from quotekeep.schema import ITEM
from quotekeep.session import register_pickle_by_value
from quotekeep.workspace import checkpoint_df

register_pickle_by_value(__name__)

_ITEMS_PER_BLOCK = 64
_MAX_FACTOR_PASSES = 200


@dataclass(frozen=True)
class ReturnVectors:
    """The returns of ``count`` items as sparse vectors (``day_no``, ``daily_return``) over ``width`` dates."""

    rows: DataFrame
    count: int
    width: int


def build_return_vectors(quotes: DataFrame, min_days: int = 60) -> ReturnVectors:
    """Build vectors for items with at least ``min_days`` returns, not all zero, and checkpoint them for reuse."""
    vectors = _to_sparse_vectors(compute_daily_returns(quotes), quotes).filter(
        (size("day_no") >= min_days) & exists("daily_return", lambda value: value != 0)
    )
    checkpointed = checkpoint_df(vectors)
    count, last_day = checkpointed.agg(
        F.count("*"), F.max(element_at("day_no", -1))
    ).first()
    return ReturnVectors(checkpointed, count, (last_day or 0) + 1)


def to_dense_returns(
    batch: pa.RecordBatch, num_dates: int, fill_value: float = 0.0
) -> np.ndarray:
    """Convert a batch of sparse return vectors to a dense item-by-date matrix."""
    return scattered(batch["day_no"], batch["daily_return"], num_dates, fill_value)


def compute_factor_loadings(quotes: DataFrame, basis_size: int = 1024) -> DataFrame:
    """Compute each item's loading on the leading singular vector of the item-by-date return matrix X.

    The decomposition works in the smaller (date) dimension: tasks compute partial sums of X^T X times a
    basis of the date space. With at most ``basis_size`` dates the basis is complete and one pass is exact.
    Otherwise, subspace iteration runs until convergence.
    """
    vectors = build_return_vectors(quotes)
    eigenvalue, eigenvector = (
        _compute_leading_eigenpair(vectors, basis_size)
        if vectors.count
        else (1.0, [0.0])
    )
    weights = lit(np.asarray(eigenvector) / math.sqrt(eigenvalue))
    terms = zip_with("day_no", "daily_return", lambda day, value: weights[day] * value)
    loadings = vectors.rows.select(
        *ITEM,
        aggregate(terms, lit(0.0), lambda acc, x: acc + x).alias("loading"),
        aggregate("daily_return", lit(0.0), lambda acc, x: acc + x * x).alias("energy"),
    )
    loading_sum, sum_of_squares = (
        loadings.agg(F.sum("loading"), F.sum("energy")).fillna(1.0).first()
    )
    return loadings.select(
        *ITEM,
        (col("loading") * math.copysign(1.0, loading_sum)).alias("loading"),
        lit(eigenvalue / sum_of_squares).alias("explained_share"),
    )


def compute_most_traded_correlations(
    quotes: DataFrame, top_n: int = 200, min_days: int = 30
) -> DataFrame:
    """Compute pairwise correlations of the ``top_n`` most traded items, each pair over its common dates.

    The correlation matrix is split into tiles, and each tile is computed from the vectors of two blocks.
    """
    returns = compute_daily_returns(quotes)
    traded_value = coalesce(F.sum(col("trprc").cast("decimal(38,0)")), lit(0)).alias(
        "traded"
    )
    top_items = (
        returns.groupBy(*ITEM)
        .agg(traded_value)
        .orderBy(desc("traded"), *ITEM)
        .limit(top_n)
    )

    block_count = math.ceil(top_n / _ITEMS_PER_BLOCK)
    block = col("block")
    other_block = col("other")
    return (
        _to_sparse_vectors(
            returns.join(broadcast(top_items), list(ITEM), "semi"), quotes
        )
        .withColumn("block", pmod(xxhash64(*ITEM), lit(block_count)))
        .withColumn("other", explode(sequence(lit(0), lit(block_count - 1))))
        .withColumn(
            "tile",
            least(block, other_block) * block_count + greatest(block, other_block),
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _correlate_tile(tile, min_days),
            "itmsnm_a string, mrktctg_a string, itmsnm_b string, mrktctg_b string,"
            " common_days bigint, correlation double",
        )
    )


def _to_sparse_vectors(returns: DataFrame, quotes: DataFrame) -> DataFrame:
    indexed_returns = returns.join(build_trading_calendar(quotes), "basdt")
    return collect_item_arrays(indexed_returns, "day_no", "daily_return").drop("basdt")


def _compute_leading_eigenpair(
    vectors: ReturnVectors, basis_size: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of X^T X and its eigenvector by subspace iteration."""
    gram_product = np.random.default_rng(0).normal(
        size=(vectors.width, min(vectors.width, basis_size))
    )
    vectors_df = vectors.rows.drop(*ITEM)
    for _ in range(_MAX_FACTOR_PASSES):
        basis = np.linalg.qr(gram_product).Q
        gram_product = sum_over_partitions(
            vectors_df, partial(_compute_gram_product, basis=basis), basis.shape
        )
        eigenvalues, coefficients = np.linalg.eigh(basis.T @ gram_product)
        eigenvalue = float(eigenvalues[-1])
        eigenvector = basis @ coefficients[:, -1]
        if (
            np.linalg.norm(
                gram_product @ coefficients[:, -1] - eigenvalue * eigenvector
            )
            <= 1e-10 * eigenvalue
        ):
            return eigenvalue, eigenvector
    raise JobError(
        f"the common factor has not settled after {_MAX_FACTOR_PASSES} passes"
    )


def _compute_gram_product(
    batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> np.ndarray:
    product = np.zeros_like(basis)
    for batch in batches:
        returns = to_dense_returns(batch, len(basis))
        product += returns.T @ (returns @ basis)
    return product


def _correlate_tile(tile: pa.Table, min_days: int) -> pa.Table:
    items = (
        tile.sort_by([(column, "ascending") for column in ITEM])
        .combine_chunks()
        .to_batches()[0]
    )
    returns = to_dense_returns(
        items, items["day_no"].flatten().to_numpy().max() + 1, np.nan
    )
    pair_in_tile = items["other"].to_numpy()[:, None] == items["block"].to_numpy()
    has_return = (~np.isnan(returns)).astype(np.int64)
    common_days = has_return @ has_return.T
    left_idx, right_idx = np.nonzero(
        np.triu(pair_in_tile & (common_days >= max(min_days, 1)), 1)
    )
    correlation = _pearson_correlation(returns[left_idx], returns[right_idx])
    return pa.table(
        {f"{column}_a": items[column].take(left_idx) for column in ITEM}
        | {f"{column}_b": items[column].take(right_idx) for column in ITEM}
        | {
            "common_days": common_days[left_idx, right_idx],
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )


def _pearson_correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations over entries present in both inputs, or NaN if either is constant on them."""
    both_present = ~np.isnan(left + right)
    unit_vectors = []
    for values in (left, right):
        # Subtract the minimum first so that a constant row becomes exactly zero, with no rounding error.
        values = values - values.min(
            axis=1, keepdims=True, where=both_present, initial=np.inf
        )
        centred = np.where(
            both_present,
            values - values.mean(axis=1, keepdims=True, where=both_present),
            0.0,
        )
        norm = np.linalg.norm(centred, axis=1, keepdims=True)
        unit_vectors.append(centred / np.where(norm > 0, norm, np.nan))
    return np.clip((unit_vectors[0] * unit_vectors[1]).sum(axis=1), -1.0, 1.0)
