"""Approximate nearest neighbour search for companies with similar returns, avoiding an all-pairs comparison.

Items are clustered into cells, and each item probes the most similar cells until it has scanned a target
number of candidates, the probe size (column ``reach``). The probe size is calibrated by comparing a sample
of items with all others and choosing the smallest size whose results are within tolerance of the exact
ones. If no smaller size qualifies, the search is exhaustive.

The search runs in tiles of bounded size. To handle skew, large cells are split into shards and frequently
probed cells are replicated (column ``lane``). Vectors are quantized to one byte per date for the shuffle.
Full vectors are joined only to each item's shortlist, which is then reranked by exact similarity.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    inline,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from quotekeep.analytics.cells import CellIndex, Items, build_cells
from quotekeep.analytics.comovement import ReturnVectors, build_return_vectors
from quotekeep.functions.matrices import slice_batches
from quotekeep.schema import ITEM
from quotekeep.session import create_local_df, register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

_CANDIDATES_PER_PEER = 2
_CALIBRATION_SAMPLE_SIZE = 256
_QUERIES_PER_INDEXED_ITEM = 2
_BATCH_ROWS = 256
_APPROX_PAIR_SCHEMA = "number bigint, peer bigint, similarity double"
_CANDIDATE_SCHEMA = "itmsnm string, mrktctg string, peer_itmsnm string, peer_mrktctg string, similarity double"


def find_similar_items(
    quotes: DataFrame, k: int = 5, tolerance: float = 0.015, tile_rows: int = 4096
) -> DataFrame:
    """Find each item's ``k`` nearest peers by the cosine similarity of their returns over all dates.

    Similarities are exact, but peer selection is approximate: on the calibration sample, the peers'
    mean similarity is within ``tolerance`` of that of an exhaustive search.
    """
    vectors = build_return_vectors(quotes)
    if vectors.count > 1:
        candidates = _find_candidates(vectors, k, tolerance, tile_rows)
    else:
        candidates = create_local_df(quotes.sparkSession, [], _CANDIDATE_SCHEMA)
    return _select_top_peers(candidates, ITEM, k).select(
        *ITEM, "place", "peer_itmsnm", "peer_mrktctg", "similarity"
    )


def _find_candidates(
    vectors: ReturnVectors, k: int, tolerance: float, tile_rows: int
) -> DataFrame:
    """Return each item's shortlist of candidates from the tiles it probes, with exact similarities."""
    # The vectors are checkpointed, so the generated ids are stable across recomputation.
    vectors_df = vectors.rows.withColumns(
        {
            "number": monotonically_increasing_id(),
            "salt": shiftrightunsigned(xxhash64(*ITEM), 2),
        }
    )
    # Use about sqrt(n) clusters to balance the cost of selecting cells against the cost of scanning them.
    num_clusters = max(
        math.ceil(math.sqrt(vectors.count) / 4),
        min(math.isqrt(vectors.count), vectors.count // tile_rows),
    )
    sample = _sample_items(
        vectors_df, vectors.count, num_clusters + _CALIBRATION_SAMPLE_SIZE
    )
    seeds = Items.of(sample[:num_clusters], vectors.width)
    sample_queries = Items.of(sample[-_CALIBRATION_SAMPLE_SIZE:], vectors.width)
    index = build_cells(vectors_df.drop(*ITEM), seeds, sample_queries, tile_rows)
    probe_size = _calibrate_probe_size(vectors_df, index, sample_queries, k, tolerance)
    log.info(
        "each of %d items is compared with about %d others", vectors.count, probe_size
    )

    queries_per_shard = (
        index.shards_visited(sample_queries, probe_size).mean(axis=0)
        / index.shards
        * vectors.count
    )
    replica_counts = np.maximum(
        1, np.ceil(queries_per_shard / (_QUERIES_PER_INDEXED_ITEM * tile_rows))
    ).astype(np.int64)
    shortlist_size = _CANDIDATES_PER_PEER * k
    shortlist = _select_top_peers(
        _search(
            vectors_df.drop(*ITEM), index, replica_counts, probe_size, shortlist_size
        ),
        ("number",),
        shortlist_size,
    )
    return _compute_exact_similarities(
        shortlist.select("number", "peer"), vectors_df, vectors.width
    )


def _sample_items(
    vectors_df: DataFrame, item_count: int, sample_size: int
) -> pa.RecordBatch:
    """Sample up to ``sample_size`` items by hash, for use as initial centroids and calibration queries."""
    threshold = int(min(1.0, 2 * sample_size / item_count) * 2**62)
    sample = (
        vectors_df.filter(col("salt") < threshold).orderBy("salt").limit(sample_size)
    )
    return sample.toArrow().combine_chunks().to_batches()[0]


def _select_top_peers(
    candidates: DataFrame, group_cols: tuple[str, ...], k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("similarity"))
    )
    return candidates.withColumn("place", rank).filter(col("place") <= k)


def _top_k_indices(similarities: np.ndarray, k: int) -> np.ndarray:
    effective_k = min(k, similarities.shape[1])
    return np.argpartition(similarities, -effective_k, axis=1)[:, -effective_k:]


def _calibrate_probe_size(
    vectors_df: DataFrame, index: CellIndex, queries: Items, k: int, tolerance: float
) -> int:
    """Return the smallest probe size within ``tolerance`` of an exhaustive search.

    Probe sizes double until one covers all items, and all of them are evaluated in a single pass.
    """
    probe_sizes = [4 * k]
    while probe_sizes[-1] < index.sizes.sum():
        probe_sizes.append(2 * probe_sizes[-1])
    matches = vectors_df.drop(*ITEM).mapInArrow(
        lambda batches: _search_calibration_peers(
            batches, index, queries, probe_sizes, k
        ),
        "reach bigint, trial bigint, similarity double",
    )
    mean_similarities = dict(
        _select_top_peers(matches, ("reach", "trial"), k)
        .groupBy("reach")
        .avg("similarity")
        .collect()
    )
    return min(
        size
        for size, mean in mean_similarities.items()
        if mean >= mean_similarities[probe_sizes[-1]] - tolerance
    )


def _search_calibration_peers(
    batches: Iterator[pa.RecordBatch],
    index: CellIndex,
    queries: Items,
    probe_sizes: list[int],
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` similarities in this partition for each probe size and calibration query."""
    cell_offsets = index.seen_before(queries)
    top_scores = np.full((len(probe_sizes), len(queries.units), k), -np.inf)
    for batch in slice_batches(batches):
        items = Items.of(batch, index.grid.width)
        cell_ids = index.grid.home(items)
        similarities = queries.similarities(items)
        shard_offsets = (items.salts - queries.salts[:, None]) % index.shards[cell_ids]
        probe_depth = (
            cell_offsets[:, cell_ids]
            + shard_offsets * index.sizes[cell_ids] / index.shards[cell_ids]
        )
        for size_idx, probe_size in enumerate(probe_sizes):
            scores = np.hstack(
                [
                    top_scores[size_idx],
                    np.where(probe_depth < probe_size, similarities, -np.inf),
                ]
            )
            top_scores[size_idx] = np.take_along_axis(
                scores, _top_k_indices(scores, k), axis=1
            )
    size_idx, query_idx, _ = valid_idx = np.nonzero(np.isfinite(top_scores))
    yield pa.record_batch(
        {
            "reach": np.array(probe_sizes)[size_idx],
            "trial": query_idx,
            "similarity": top_scores[valid_idx],
        }
    )


def _search(
    vectors_df: DataFrame,
    index: CellIndex,
    replica_counts: np.ndarray,
    probe_size: int,
    k: int,
) -> DataFrame:
    assignments_ddl = "stops array<struct<cell: bigint, shard: bigint, lane: bigint, resident: boolean>>"
    assigned_df = vectors_df.mapInArrow(
        lambda batches: (
            _assign_tiles(batch, index, replica_counts, probe_size)
            for batch in slice_batches(batches)
        ),
        f"number bigint, code binary, {assignments_ddl}",
    )
    num_dates = index.grid.width
    return (
        assigned_df.select("number", "code", inline("stops"))
        .groupBy("cell", "shard", "lane")
        .applyInArrow(
            lambda tile: _search_tile(tile, num_dates, k), _APPROX_PAIR_SCHEMA
        )
    )


def _assign_tiles(
    batch: pa.RecordBatch, index: CellIndex, replica_counts: np.ndarray, probe_size: int
) -> pa.RecordBatch:
    """Assign items to tiles: each is indexed in every replica of its shard and queries one replica per probed shard."""
    items = Items.of(batch, index.grid.width)
    cell_ids = index.grid.home(items)
    tile_counts = np.c_[
        index.shards_visited(items, probe_size), replica_counts[cell_ids]
    ]
    row, column = np.nonzero(tile_counts)
    repeats = tile_counts[row, column]
    repeat_idx = np.arange(repeats.sum()) - np.repeat(
        repeats.cumsum() - repeats, repeats
    )
    row = np.repeat(row, repeats)
    column = np.repeat(column, repeats)

    is_indexed = column == len(index.sizes)
    salt = items.salts[row]
    cell = np.where(is_indexed, cell_ids[row], column)
    shard = np.where(is_indexed, salt, salt + repeat_idx) % index.shards[cell]
    replica = np.where(
        is_indexed, repeat_idx, salt // index.shards[cell] % replica_counts[cell]
    )
    assignments = pa.StructArray.from_arrays(
        [cell, shard, replica, is_indexed], ["cell", "shard", "lane", "resident"]
    )
    offsets = pa.array(np.r_[0, tile_counts.sum(axis=1).cumsum()], pa.int32())
    assignments = pa.ListArray.from_arrays(offsets, assignments)
    return pa.record_batch(
        {"number": items.numbers, "code": items.codes(), "stops": assignments}
    )


def _search_tile(tile: pa.Table, num_dates: int, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates among the indexed items of one tile."""
    rows = tile.combine_chunks().to_batches()[0]
    indexed_rows = rows.filter(rows["resident"])
    query_rows = rows.filter(pc.invert(rows["resident"]))
    indexed_items = Items.of_codes(indexed_rows, num_dates)
    top_idx = np.zeros((query_rows.num_rows, min(k, indexed_rows.num_rows)), np.int64)
    scores = np.zeros(top_idx.shape)
    for start in range(0, len(top_idx) if top_idx.size else 0, _BATCH_ROWS):
        chunk = slice(start, start + _BATCH_ROWS)
        similarities = Items.of_codes(query_rows[chunk], num_dates).similarities(
            indexed_items
        )
        top_idx[chunk] = _top_k_indices(similarities, k)
        scores[chunk] = np.take_along_axis(similarities, top_idx[chunk], axis=1)
    query_idx, _ = valid_idx = np.nonzero(np.isfinite(scores))
    query_ids = query_rows["number"].take(query_idx)
    return pa.table(
        {
            "number": query_ids,
            "peer": indexed_items.numbers[top_idx[valid_idx]],
            "similarity": scores[valid_idx],
        }
    )


def _compute_exact_similarities(
    pairs: DataFrame, vectors_df: DataFrame, num_dates: int
) -> DataFrame:
    """Join each pair to both items' keys and full vectors, and compute its exact cosine similarity."""

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query, peer = (
            pa.RecordBatch.from_struct_array(batch[side]) for side in ("own", "other")
        )
        cosines = (
            Items.of(query, num_dates).units * Items.of(peer, num_dates).units
        ).sum(axis=1)
        key_columns = {column: query[column] for column in ITEM} | {
            f"peer_{column}": peer[column] for column in ITEM
        }
        return pa.record_batch(key_columns | {"similarity": cosines})

    pairs = pairs.join(
        vectors_df.select(col("number").alias("peer"), struct("*").alias("other")),
        "peer",
    )
    pairs = pairs.join(vectors_df.select("number", struct("*").alias("own")), "number")
    return pairs.mapInArrow(
        lambda batches: map(score_batch, slice_batches(batches)), _CANDIDATE_SCHEMA
    )
