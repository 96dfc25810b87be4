"""Every query with a SQL equivalent must match DuckDB's result in column names, types and rows."""

import importlib
from pathlib import Path

import pytest

from quotekeep.plans import named_queries
from tests.comparing import assert_same_table, run_sql

QUERIES = named_queries()


def statement_of(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_sql(spark, folder, name):
    expected = run_sql(statement_of(name), folder)
    assert_same_table(QUERIES[name](spark, folder).toArrow(), expected)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
