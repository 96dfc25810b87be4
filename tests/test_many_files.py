"""Floating-point aggregates must not depend on how rows are distributed across files."""

import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotekeep.analytics.markets import compute_betas
from quotekeep.models.outliers import fit_market_models
from quotekeep.plans import analytics, models
from quotekeep.streaming.monitors import compute_return_baselines
from tests.building import make_price_history, quotes, weekdays
from tests.comparing import assert_same_table, run_sql
from tests.test_queries_match_sql import QUERIES, statement_of

DAYS = weekdays(date(2023, 1, 2), 60)
NUMERIC_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ in (analytics.__name__, models.__name__)
]


@pytest.fixture(scope="module")
def constant_returns(spark, tmp_path_factory):
    """Constant-return items in mixed, all-constant and single-item markets, stored as one file per month."""
    rows = make_price_history(
        "Moving", DAYS, np.random.default_rng(0).normal(0, 0.02, 60), "mixed"
    )
    for item_no in range(1, 21):
        for market in ("mixed", "constant", f"alone {item_no}"):
            price_history = make_price_history(
                f"item {item_no}", DAYS, np.zeros(60), market, seed=item_no
            )
            rows += [
                row | {"clpr": 100 + item_no, "vs": item_no} for row in price_history
            ]
    np.random.default_rng(1).shuffle(rows)
    folder = tmp_path_factory.mktemp("constant")
    for month in (1, 2, 3):
        table = quotes(
            spark, *(row for row in rows if row["basdt"].month == month)
        ).toArrow()
        pq.write_table(table, folder / f"{month}.parquet")
    return spark.read.parquet(str(folder))


def test_constant_returns_have_null_correlation_and_constant_markets_have_null_beta(
    constant_returns,
):
    betas = compute_betas(constant_returns).filter("itmsnm <> 'Moving'").collect()
    assert len(betas) == 60
    assert all(
        (row.beta, row.correlation) == (0 if row.mrktctg == "mixed" else None, None)
        for row in betas
    )


def test_constant_returns_have_no_alert_baseline(constant_returns):
    assert [
        row.itmsnm for row in compute_return_baselines(constant_returns).collect()
    ] == ["Moving"]


def test_market_with_one_constant_return_is_skipped_as_singular(constant_returns):
    assert {row.mrktctg for row in fit_market_models(constant_returns).collect()} == {
        "mixed",
        "constant",
    }


@pytest.fixture(scope="module")
def scattered_folder(awkward_folder, tmp_path_factory):
    """A copy of the edge-case dataset with the quote history split round-robin across seven files."""
    folder = tmp_path_factory.mktemp("scattered") / "data"
    shutil.copytree(
        awkward_folder, folder, ignore=shutil.ignore_patterns("quote_history.parquet")
    )
    history = pq.read_table(f"{awkward_folder}/quote_history.parquet")
    (folder / "quote_history.parquet").mkdir()
    for part in range(7):
        rows = history.take(np.arange(part, len(history), 7))
        pq.write_table(rows, folder / "quote_history.parquet" / f"{part}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name", [*filter(statement_of, NUMERIC_QUERIES), "stream_price_alerts"]
)
def test_query_matches_sql_over_many_files(spark, scattered_folder, name):
    assert_same_table(
        QUERIES[name](spark, scattered_folder).toArrow(),
        run_sql(statement_of(name), scattered_folder),
    )
