"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Each vector gets a key on each of several Hilbert curves, and Spark range-partitions and sorts the keys. A
query is scored against the vectors in a window around its position on each curve, one bounded block at a
time. The top candidates from all windows are merged and ranked by exact cosine similarity.

The window size is calibrated so that a sample of vectors finds its true neighbours. It stays small when
the vectors have structure, and grows with the table when they are pure noise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    unhex,
    xxhash64,
)

from quotekeep.functions.matrices import slice_batches
from quotekeep.llm.frames import broadcast_if_small
from quotekeep.llm.hilbert import Curves
from quotekeep.llm.ragged import concat_ranges
from quotekeep.session import create_local_df, register_pickle_by_value
from quotekeep.workspace import stored

register_pickle_by_value(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
LEAST_WINDOW = 64
# Bound task memory: a task holds one block of a curve, plus the queries that probe it from one range of that curve.
MOST_IN_BLOCK, STRETCH = 4096, 32_768
_ROWS_AT_ONCE = 512
_FOUND = "query binary, digest binary, ids array<long>, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    n_curves: int = 16,
    recall: float = 0.96,
    sample_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``vec_id, embedding`` row matching ``is_query``.

    Returns ``query_id, rank, vec_id, score``, excluding self-matches. The score is the cosine similarity of
    the original vectors in double precision, and ties are broken by the smaller id. Every row is indexed.
    The grids and window size are fitted on at most ``sample_rows`` vectors, so that the sample reaches the
    target ``recall`` relative to a brute-force search.

    A vector is skipped if it or its id is null, or if it is empty, all zeros, or contains a null or non-finite
    component. Shorter vectors are zero-padded. A duplicate id is returned once, with its best score. Other
    columns are used only by ``is_query``, and empty input returns no rows.
    """
    if min(k, n_curves, sample_rows) < 1:
        raise ValueError("k, n_curves and sample_rows must be positive")
    valid_df = _filter_valid_vectors(
        vectors.select(
            col("vec_id").cast("long"),
            "embedding",
            is_query.eqNullSafe(True).alias("asked"),
        )
    )
    entries = stored(_deduplicate_vectors(valid_df, k + 1))
    n_entries, width = entries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_entries:
        return create_local_df(vectors.sparkSession, [], RESULT_SCHEMA)

    sample = entries.orderBy("digest").limit(sample_rows).toArrow()
    positions = _compute_curve_positions(
        entries,
        Curves.fit(_normalize_rows(_to_scaled_matrix(sample, width)), n_curves, seed),
        n_entries,
        width,
    )
    window = max(
        _calibrate_window_size(entries, positions, sample, k + 1, width, recall),
        LEAST_WINDOW,
        k,
    )
    candidates = _merge_top_k(
        _search(entries.join(positions, "digest"), window, n_entries, k + 1, width),
        k + 1,
    )

    queries = (
        valid_df.filter("asked")
        .select(col("vec_id").alias("query_id"), col("digest").alias("query"))
        .distinct()
    )
    pairs = queries.join(candidates, "query").select(
        "query_id", explode("ids").alias("vec_id"), "score"
    )
    pairs = (
        pairs.filter("query_id <> vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = rows.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hash_parts = [
        lpad(F.hex(xxhash64(lit(salt), "embedding")), 16, "0") for salt in range(2)
    ]
    return valid_df.withColumn("digest", unhex(concat(*hash_parts)))


def _deduplicate_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Return one entry per distinct vector. Duplicates tie, so only the ``count`` smallest ids can be in a result."""
    rank = dense_rank().over(Window.partitionBy("digest", "asked").orderBy("vec_id"))
    smallest_ids_df = rows.withColumn("rank", rank).filter(col("rank") <= count)
    ids = F.slice(sort_array(collect_set("vec_id")), 1, count).alias("ids")
    is_query = bool_or("asked").alias("asked")
    return smallest_ids_df.groupBy("digest").agg(
        first("embedding").alias("embedding"), ids, is_query
    )


def _compute_curve_positions(
    entries: DataFrame, curves: Curves, n_entries: int, width: int
) -> DataFrame:
    """Return each entry's zero-based position on each curve as ``digest, curve, place``. Only keys are sorted."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = curves.keys(_normalize_rows(_to_scaled_matrix(batch, width)))
            curve_idx, row_idx = np.divmod(np.arange(len(keys)), len(batch))
            keys = pa.Array.from_buffers(
                pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
            )
            yield pa.record_batch(
                {
                    "curve": curve_idx,
                    "key": keys.cast(pa.binary()),
                    "digest": batch["digest"].take(row_idx),
                }
            )

    keys = stored(
        entries.select("digest", "embedding").mapInArrow(
            compute_keys, "curve long, key binary, digest binary"
        )
    )
    sorted_keys = keys.repartitionByRange(*keys.columns).sortWithinPartitions(
        *keys.columns
    )
    partition_id = spark_partition_id().alias("part")
    row_id = monotonically_increasing_id().alias("serial")
    indexed_df = stored(sorted_keys.select("digest", "curve", partition_id, row_id))
    preceding_rows = F.sum(F.count("*")).over(Window.orderBy("part")) - F.count("*")
    partition_offsets = stored(
        indexed_df.groupBy("part").agg(
            (preceding_rows - F.min("serial")).alias("offset")
        )
    )
    position = col("serial") + col("offset") - col("curve") * n_entries
    return indexed_df.join(broadcast_if_small(partition_offsets), "part").select(
        "digest", "curve", position.alias("place")
    )


def _calibrate_window_size(
    entries: DataFrame,
    positions: DataFrame,
    sample: pa.Table,
    count: int,
    width: int,
    recall: float,
) -> int:
    """Return the ``recall`` quantile of the distance from sampled vectors to their true neighbours on the best curve."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_top_k(sample, pa.table(batch), count, width).to_batches()

    ground_truth = _merge_top_k(
        entries.mapInArrow(brute_force_search, _FOUND), count
    ).filter(col("query") != col("digest"))
    endpoints = stored(
        ground_truth.selectExpr(
            "struct(query, digest) AS pair", "explode(array(query, digest)) AS digest"
        )
    )
    by_pair_and_curve = positions.join(broadcast_if_small(endpoints), "digest").groupBy(
        "pair", "curve"
    )
    curve_distances = by_pair_and_curve.agg(
        (F.max("place") - F.min("place")).alias("apart")
    )
    min_distances = [
        row[1] for row in curve_distances.groupBy("pair").min("apart").collect()
    ]
    return int(np.quantile(min_distances or [0], recall, method="higher"))


def _search(
    placed: DataFrame, window: int, n_entries: int, count: int, width: int
) -> DataFrame:
    """Find each query's nearest entries in every block that overlaps its window, on every curve."""
    block_size = min(window // 2, MOST_IN_BLOCK)
    position = col("place")
    window_bounds = greatest(position - window, lit(0)), least(
        position + window, lit(n_entries - 1)
    )

    def bucket_id(size: int) -> Column:
        return floor(position / size)

    def explode_window_buckets(size: int) -> Column:
        return explode(sequence(*(floor(bound / size) for bound in window_bounds)))

    def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
        return _search_top_k(queries, block, count, width)

    group_keys = "curve", "block", "stretch"
    queries_df = placed.filter("asked").select(
        "*",
        explode_window_buckets(block_size).alias("block"),
        bucket_id(STRETCH).alias("stretch"),
    )
    entries_df = placed.select(
        "*",
        bucket_id(block_size).alias("block"),
        explode_window_buckets(STRETCH).alias("stretch"),
    )
    # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
    queries_df = queries_df.toDF(*queries_df.columns)
    return (
        queries_df.groupBy(*group_keys)
        .cogroup(entries_df.groupBy(*group_keys))
        .applyInArrow(search_block, _FOUND)
    )


def _merge_top_k(found: DataFrame, count: int) -> DataFrame:
    """Merge partial results into the top ``count`` distinct candidates per query."""
    rank = dense_rank().over(
        Window.partitionBy("query").orderBy(desc("score"), "ids", "digest")
    )
    return (
        found.withColumn("rank", rank)
        .filter(col("rank") <= count)
        .drop("rank")
        .distinct()
    )


def _search_top_k(
    queries: pa.Table, entries: pa.Table, count: int, width: int
) -> pa.Table:
    """Return the ``count`` nearest entries for each query.

    A matrix product selects the candidates. Its rounding depends on the matrix shapes, so candidates are
    rescored individually, which gives a pair the same score in every block and batch.
    """
    query_vectors = _to_scaled_matrix(queries, width)
    entry_vectors = _to_scaled_matrix(entries, width)
    norms = np.sqrt((entry_vectors**2).sum(axis=1))
    unit_vectors = _normalize_rows(entry_vectors)
    min_ids = pc.list_element(entries["ids"], 0).to_numpy()
    count = min(count, len(entry_vectors))
    indices = np.empty((len(query_vectors), count), np.int64)
    scores = np.empty((len(query_vectors), count))
    for start in range(0, len(query_vectors), _ROWS_AT_ONCE):
        for row, approx_scores in enumerate(
            _normalize_rows(query_vectors[start : start + _ROWS_AT_ONCE])
            @ unit_vectors.T,
            start,
        ):
            candidates = np.flatnonzero(
                approx_scores >= np.partition(approx_scores, -count)[-count] - 1e-9
            )
            exact_scores = (entry_vectors[candidates] * query_vectors[row]).sum(
                axis=1
            ) / (norms[candidates] * np.sqrt((query_vectors[row] ** 2).sum()))
            top_k = np.lexsort((min_ids[candidates], -exact_scores))[:count]
            indices[row], scores[row] = candidates[top_k], exact_scores[top_k]
    neighbours = (
        entries.select(["digest", "ids"])
        .take(indices.ravel())
        .append_column("score", pa.array(scores.ravel()))
    )
    return neighbours.add_column(
        0,
        "query",
        queries["digest"].take(np.repeat(np.arange(len(query_vectors)), count)),
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix. Each is scaled by a power of two (lossless) so squaring cannot overflow."""
    lengths = np.asarray(pc.list_value_length(rows["embedding"]), np.int64)
    matrix = np.zeros((len(rows), width))
    matrix.ravel()[concat_ranges(np.arange(len(rows)) * width, lengths)] = (
        pc.list_flatten(rows["embedding"])
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
