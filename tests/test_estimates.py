"""Tests that compare sketches, factor loadings and the peer search with exact brute-force results."""

import logging
from datetime import date

import numpy as np
import pandas as pd
import pytest

from quotekeep.analytics import comovement, peers, sketches
from quotekeep.plans import analytics, common_sql
from quotekeep.plans.common import history
from tests.building import make_price_history, quotes, weekdays
from tests.comparing import run_sql
from tests.plain import ITEM_KEY, read, build_return_matrix, read_quotes_with_returns

DAYS = weekdays(date(2023, 1, 2), 64)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(
        f"""
        SELECT mrktctg, {common_sql.MONTH} AS month, count(*), count(DISTINCT itmsnm), count(DISTINCT (basdt, itmsnm))
        FROM ({common_sql.typed("raw_quotes", "NULL")}) WHERE {common_sql.HAS_KEY}
        GROUP BY GROUPING SETS ((mrktctg, month), (mrktctg))""",
        folder,
    )
    expected = {row[:2]: row[2:] for row in zip(*exact.to_pydict().values())}
    actual = analytics.approx_distinct_items(spark, folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row.row_count == expected[row[:2]][0]
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_quantiles_are_within_rank_error_bound(spark, folder):
    statement = f"SELECT mrktctg, {common_sql.MONTH}, list(fltrt) FROM ({common_sql.QUOTES_WITH_CHANGE_RATE}) GROUP BY 1, 2"
    groups = {
        row[:2]: np.sort(row[2])
        for row in zip(*run_sql(statement, folder).to_pydict().values())
    }
    actual = analytics.approx_return_quantiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row[:2]]
        assert row.row_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= len(values) / 1000 + 1
            )


def assert_frequent_items(actual: list, records: pd.DataFrame, column: str) -> None:
    counts = records[column].value_counts()
    total = len(records)
    estimates = {
        row.field_value: row.row_estimate for row in actual if row.field_name == column
    }
    assert (
        set(counts.index[counts >= 0.01 * total])
        <= set(estimates)
        <= set(counts.index[counts >= 0.008 * total])
    )
    assert all(
        abs(estimate - counts[value]) <= 0.002 * total
        for value, estimate in estimates.items()
    )
    assert {row.total_rows for row in actual} == {total}


def test_most_reloaded_returns_frequent_values(spark, folder):
    actual = analytics.approx_most_reloaded(spark, folder).collect()
    for column in ("itmsnm", "basdt"):
        assert_frequent_items(actual, read(folder, "raw_quotes"), column)


def test_frequent_values_stay_accurate_when_sketches_overflow(spark):
    repeated_values = (
        ["often"] * 2000 + ["seldom"] * 1590 + [None] * 30_000 + [""] * 60_000
    )
    values = np.random.default_rng(0).permutation(
        np.array(repeated_values + list(map(str, range(106_410))), object)
    )
    records = pd.DataFrame({"name": values, "nothing": None})
    df = spark.createDataFrame(records, "name string, nothing string").repartition(13)
    assert_frequent_items(
        sketches.find_frequent_values(df, ("name", "nothing")).collect(),
        records,
        "name",
    )


@pytest.mark.parametrize("basis_size", [1024, 12])
def test_factor_loadings_match_leading_singular_vector(spark, folder, basis_size):
    matrix = build_return_matrix(read_quotes_with_returns(folder))
    left_vectors, singular_values, _ = np.linalg.svd(matrix.values, full_matrices=False)
    actual = (
        comovement.compute_factor_loadings(history(spark, folder), basis_size)
        .toPandas()
        .set_index(ITEM_KEY)
    )
    assert len(actual) == len(matrix)
    assert np.allclose(
        actual.loading[matrix.index],
        left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum()),
        atol=1e-9,
    )
    assert np.allclose(
        actual.explained_share, singular_values[0] ** 2 / (singular_values**2).sum()
    )


def assert_peer_similarity(
    actual: pd.DataFrame, matrix: pd.DataFrame, shortfall: float = 0.03
) -> None:
    unit_vectors = matrix.values / np.linalg.norm(matrix.values, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    k = min(5, len(matrix) - 1)
    np.fill_diagonal(cosines, -np.inf)
    actual = actual.sort_values([*ITEM_KEY, "place"])
    item_indices, peer_indices = (
        matrix.index.get_indexer(pd.MultiIndex.from_frame(actual[columns]))
        for columns in (ITEM_KEY, ["peer_itmsnm", "peer_mrktctg"])
    )
    assert list(actual.place) == list(range(1, k + 1)) * len(matrix)
    assert len(set(zip(item_indices, peer_indices))) == len(actual)
    assert np.allclose(actual.similarity, cosines[item_indices, peer_indices])
    assert (np.diff(actual.similarity.values.reshape(-1, k)) <= 0).all()
    assert actual.similarity.mean() >= np.sort(cosines)[:, -k:].mean() - shortfall


def test_peer_similarity_is_close_to_exact_top_k(spark, folder):
    assert_peer_similarity(
        analytics.approx_similar_items(spark, folder).toPandas(),
        build_return_matrix(read_quotes_with_returns(folder)),
    )


def make_quotes_from_returns(returns: np.ndarray) -> list[dict]:
    return [
        row
        for i, item_returns in enumerate(returns)
        for row in make_price_history(f"item {i}", DAYS, item_returns)
    ]


def test_peer_search_needs_few_comparisons_with_many_duplicates(spark, caplog):
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.01, (20, 64)).repeat(30, axis=0) + rng.normal(
        0, 0.003, (600, 64)
    )
    returns[:200] = returns[0]
    rows = make_quotes_from_returns(returns)
    with caplog.at_level(logging.INFO, peers.__name__):
        actual = peers.find_similar_items(quotes(spark, *rows), tile_rows=8).toPandas()
    assert_peer_similarity(actual, build_return_matrix(pd.DataFrame(rows)))
    _, search_width = next(
        record.args for record in caplog.records if record.name == peers.__name__
    )
    assert search_width <= 80


@pytest.mark.parametrize("count", [2, 4, 150])
def test_peer_search_is_exact_with_zero_tolerance(spark, count):
    rows = make_quotes_from_returns(
        np.random.default_rng(0).normal(0, 0.01, (count, 64))
    )
    actual = peers.find_similar_items(
        quotes(spark, *rows), tolerance=0, tile_rows=8
    ).toPandas()
    assert_peer_similarity(
        actual, build_return_matrix(pd.DataFrame(rows)), shortfall=1e-12
    )


def test_single_item_has_no_peers(spark):
    assert peers.find_similar_items(
        quotes(spark, *make_quotes_from_returns(np.full((1, 64), 0.01)))
    ).isEmpty()
