"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from quotekeep.sources.datasets import SCHEMAS


def run_sql(statement: str, folder: str, *extra_tables: str) -> pa.Table:
    """Run a statement in DuckDB, with the datasets in ``folder`` and any ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, *extra_tables):
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(_tuples(actual), _tuples(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _tuples(table: pa.Table):
    return zip(*(column.to_pylist() for column in table.columns))


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind) or pa.types.is_large_list(kind):
        return f"list<{_type_name(kind.value_type)}>"
    return str(kind).removeprefix("large_").removesuffix("_view")


def _order(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
