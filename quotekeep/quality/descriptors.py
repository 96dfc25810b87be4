"""Validate schema descriptors against raw records before a load depends on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    forall,
    lit,
    lower,
    posexplode,
    when,
)

from quotekeep.functions import parsing
from quotekeep.functions.json_text import parse_json_variant
from quotekeep.schema import DESCRIPTOR_TYPES

_MISSING_COLUMN = ""
_UNKNOWN_TYPE = ""
_PARSERS = {
    "STRING": parsing.empty_to_null,
    "INTEGER": parsing.parse_integer,
    "FLOAT": parsing.parse_decimal,
    "DATE": parsing.parse_compact_date,
    "TIMESTAMP": parsing.parse_iso_timestamp,
}


def parse_descriptor_entries(descriptors_df: DataFrame) -> DataFrame:
    """Return one row per entry of each descriptor whose ``body`` is a JSON array of objects."""
    entries = parse_json_variant(col("body")).try_cast(
        "array<struct<mode:string, name:string, type:string>>"
    )
    return (
        descriptors_df.filter(forall(entries, lambda entry: entry.isNotNull()))
        .select("descriptor_name", posexplode(entries).alias("position", "entry"))
        .select("descriptor_name", (col("position") + 1).alias("field_no"), "entry.*")
    )


def check_conformance(descriptors_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count the missing and unparseable raw values for each descriptor entry.

    The number of distinct (column, type) pairs is bounded, so all of them are checked in a single pass
    over the records, regardless of the number of descriptors.
    """
    string_columns = [
        column_name for column_name, dtype in records_df.dtypes if dtype == "string"
    ]
    field_name = lower("name")
    field_type = col("type")
    entries_df = parse_descriptor_entries(descriptors_df).withColumns(
        {
            "column": when(field_name.isin(string_columns), field_name).otherwise(
                _MISSING_COLUMN
            ),
            "kind": when(field_type.isin(*DESCRIPTOR_TYPES), field_type).otherwise(
                _UNKNOWN_TYPE
            ),
        }
    )
    counts_df = _count_invalid_values(
        records_df, entries_df.select("column", "kind").distinct().collect()
    )
    entry_counts_df = entries_df.join(counts_df, ["column", "kind"], "left").fillna(
        0, ["null_count", "bad_count"]
    )

    is_nullable = ~col("mode").eqNullSafe("REQUIRED")
    return entry_counts_df.select(
        "descriptor_name",
        "field_no",
        col("name").alias("field_name"),
        col("type").alias("field_type"),
        "null_count",
        "bad_count",
        ((col("bad_count") == 0) & (is_nullable | (col("null_count") == 0))).alias(
            "passed"
        ),
    )


def _count_invalid_values(
    records_df: DataFrame, checks: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count the blank and unparseable values for each (column, type) pair in ``checks``."""
    columns, field_types = map(
        list, zip(*(checks or [(_MISSING_COLUMN, _UNKNOWN_TYPE)]))
    )
    raw_values = (
        lit(None).cast("string") if column == _MISSING_COLUMN else col(column)
        for column in columns
    )
    check_index = col("check")
    raw_value = col("text")
    is_parseable = lit(False)
    for parser_type, parse in _PARSERS.items():
        uses_parser = check_index.isin(
            [
                index
                for index, field_type in enumerate(field_types)
                if field_type == parser_type
            ]
        )
        is_parseable = when(uses_parser, parse(raw_value).isNotNull()).otherwise(
            is_parseable
        )
    is_blank = parsing.is_blank(raw_value)
    return (
        records_df.select(posexplode(array(*raw_values)).alias("check", "text"))
        .groupBy(check_index)
        .agg(
            count_if(is_blank).alias("null_count"),
            count_if(~is_blank & ~is_parseable).alias("bad_count"),
        )
        .withColumns(
            {"column": lit(columns)[check_index], "kind": lit(field_types)[check_index]}
        )
    )
