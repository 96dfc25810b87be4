from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quotekeep.llm import neighbours, queries
from quotekeep.llm.hilbert import compute_hilbert_keys
from quotekeep.llm.neighbours import find_nearest_neighbours
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, read_table_rows, add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
QUERY_FILTER = "vec_id % 50 = 0"


def compute_recall(results, rows) -> float:
    """Validate ranks and scores, then return recall@5 against the exact nearest neighbours."""
    ids, vectors = zip(*sorted(rows))
    assert ids == tuple(range(len(rows)))
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    results, hits = sorted(results), []
    assert [(row.query_id, row.rank) for row in results] == list(
        product(ids[::50], range(1, 6))
    )
    for start in range(0, len(results), 5):
        query_id, top_k = results[start].query_id, results[start : start + 5]
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -2
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[row.vec_id] for row in top_k], abs=1e-14
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += [row.vec_id in np.argsort(-cosines, kind="stable")[:5] for row in top_k]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_consecutive_hilbert_keys_are_adjacent_cells(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint32)
    keys = list(map(bytes, compute_hilbert_keys(cells, bits)))
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)].astype(int)
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_embedding_neighbours_query_reaches_90_percent_recall(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = read_table_rows(folder, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(queries.embedding_neighbours(spark, folder).collect(), rows)
        >= 0.9
    )


@pytest.mark.parametrize("noise, widest", [(0.2, 100), (20, 1000)])
def test_search_window_adapts_to_data(spark, monkeypatch, noise, widest):
    windows, original_search = [], neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: windows.append(args[1]) or original_search(*args),
    )
    monkeypatch.setattr(neighbours, "STRETCH", 1500)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 32))[rng.integers(300, size=12_000)]
    vectors += noise * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        documents(spark, rows, VECTOR_SCHEMA), expr(QUERY_FILTER), 5
    )
    assert compute_recall(result_df.collect(), rows) >= 0.93
    assert windows[0] < widest


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (7, [1e300, 0.0]), (3, [1e-300]), (9, [-3.0, 4.0])]
    rows += [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0])]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = add_conflicting_columns(
        documents(spark, rows, VECTOR_SCHEMA), "score", "rank", "digest", "asked"
    )
    result_df = find_nearest_neighbours(vectors_df, expr(QUERY_FILTER), 5)
    assert_same_rows(
        result_df.collect(),
        [(0, 1, 3, 1.0), (0, 2, 5, 1.0), (0, 3, 7, 1.0), (0, 4, 9, -0.6)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        documents(spark, rows, VECTOR_SCHEMA), expr(QUERY_FILTER), 5
    )
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
