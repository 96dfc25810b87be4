"""Strict ingestion: valid records are stored with typed columns, invalid ones are quarantined verbatim."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, array_join, col, concat_ws, when

from quotekeep.errors import IntegrityError
from quotekeep.functions.parsing import is_blank
from quotekeep.schema import FIGURES, ITEM
from quotekeep.session import run_concurrently
from quotekeep.sources.table import Table
from quotekeep.warehouse.records import parse_raw_column

_PLAIN_INTEGER = r"-?\d{1,18}+"
_PLAIN_RATE = r"-?\d*\.?\d++"
_PLAIN_NUMERIC_FIELDS_PATTERN = (
    "^"
    + ",".join(_PLAIN_RATE if name == "fltrt" else _PLAIN_INTEGER for name in FIGURES)
    + r"\z"
)


def flag_bad_fields(records: DataFrame) -> DataFrame:
    """Add ``bad_fields``, listing missing or invalid key columns and unparseable numeric columns (``''`` if none)."""
    invalid_key_conditions = {"basdt": parse_raw_column("basdt").isNull()} | {
        column: is_blank(col(column)) for column in ITEM
    }
    unparseable_fields = (
        when(parse_raw_column(name).isNull() & ~is_blank(col(name)), name)
        for name in FIGURES
    )
    # Fast path: a single regex match validates nearly every record. Only the rest are parsed column by column.
    all_plain_numbers = array_join(array(*FIGURES), ",", "").rlike(
        _PLAIN_NUMERIC_FIELDS_PATTERN
    )
    bad_numeric_fields = when(
        ~all_plain_numbers, array_compact(array(*unparseable_fields))
    )
    bad_key_fields = (
        when(is_invalid, name) for name, is_invalid in invalid_key_conditions.items()
    )
    return records.withColumn(
        "bad_fields", concat_ws(",", *bad_key_fields, bad_numeric_fields)
    )


def ingest_records(
    records: DataFrame, typed_table: Table, quarantine_table: Table
) -> None:
    """Overwrite ``typed_table`` with the valid records and ``quarantine_table`` with the invalid ones.

    Raises:
        IntegrityError: The written row counts do not add up to the input row count.
    """
    flagged_df = flag_bad_fields(records)
    is_valid = col("bad_fields") == ""
    parsed_columns = {
        column: parse_raw_column(column) for column in ("basdt", *FIGURES)
    }
    input_count, valid_count, quarantined_count = run_concurrently(
        typed_table.spark,
        records.count,
        lambda: _overwrite_and_count(
            typed_table,
            flagged_df.filter(is_valid).drop("bad_fields").withColumns(parsed_columns),
        ),
        lambda: _overwrite_and_count(quarantine_table, flagged_df.filter(~is_valid)),
    )
    if valid_count + quarantined_count != input_count:
        raise IntegrityError(
            f"received {input_count} rows, stored {valid_count}, quarantined {quarantined_count}"
        )


def _overwrite_and_count(table: Table, df: DataFrame) -> int:
    table.overwrite(df)
    return table.read().count()
