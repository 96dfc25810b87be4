"""Helpers for building and combining column predicates."""

import operator
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, isnull, when

# Rendering literals as SQL sends a long list to the JVM in one call. Dates passed as objects would
# also go through Java's legacy calendar, which shifts some dates in 1582.
_LITERAL_TEMPLATES = {date: "DATE '{}'", int: "{}"}


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return all_of(isnotnull(column) for column in columns)


def is_finite(column: str) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def varies(column: str) -> Column:
    """Return an aggregate that is true if the values are not all equal.

    Variance is unreliable for this, because merging partial aggregates introduces floating-point error.
    """
    return F.min(column) < F.max(column)


def null_safe_isin(column: str, values: Collection) -> Column:
    """Like ``isin``, but ``None`` matches null. Uses literals so Spark can prune partitions and row groups."""
    non_null_values = sorted(value for value in values if value is not None)
    template = (
        _LITERAL_TEMPLATES.get(type(non_null_values[0])) if non_null_values else None
    )
    if template:
        predicate = expr(
            f"{quoted(column)} IN ({', '.join(map(template.format, non_null_values))})"
        )
    else:
        predicate = col(column).isin(non_null_values)
    return predicate | isnull(column) if None in values else predicate


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
