"""Convert raw, all-string records to typed warehouse rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from quotekeep.functions import parsing
from quotekeep.functions.conditions import null_safe_isin
from quotekeep.schema import FIGURES, ITEM

_MAX_LISTED_RUNS = 1_000


def parse_raw_column(column: str) -> Column:
    """Parse a raw column to its warehouse type. Names are kept verbatim; unparseable values become null."""
    parsers = {
        "basdt": parsing.parse_compact_date,
        "itmsnm": parsing.empty_to_null,
        "mrktctg": parsing.empty_to_null,
        "fltrt": parsing.parse_decimal,
    }
    return parsers.get(column, parsing.parse_integer)(col(column))


def typed_quotes(records: DataFrame, load_time: Column, *carried: str) -> DataFrame:
    """Return the ``carried`` passthrough columns and the 15 typed warehouse columns. No rows are dropped."""
    return records.select(
        *carried,
        *(parse_raw_column(column).alias(column) for column in (*ITEM, *FIGURES)),
        load_time.alias("update_ts"),
        lit(None).cast("timestamp_ntz").alias("modified"),
        parse_raw_column("basdt").alias("basdt"),
    )


def filter_records_by_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records that belong to ``runs``.

    A small set of runs is pushed down as a filter, so the scan skips the files and row groups of other runs
    and the cost of a daily job does not grow with the archive. Larger sets use a semi join instead.
    """
    run_ids = runs.select("run_id").take(_MAX_LISTED_RUNS + 1)
    if len(run_ids) > _MAX_LISTED_RUNS:
        return records.join(runs, "run_id", "semi")
    return records.filter(null_safe_isin("run_id", {row.run_id for row in run_ids}))


def build_quotes_for_runs(
    records: DataFrame,
    runs: DataFrame,
    keep_unknown: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Convert the records of ``runs`` to warehouse rows, using each run's start time as the load time.

    With ``keep_unknown``, records of other runs are kept with a null load time. The ``carried`` columns come first.
    """
    join_type = "left" if keep_unknown else "inner"
    joined_df = records.join(runs.select("run_id", "started_at"), "run_id", join_type)
    return typed_quotes(joined_df, col("started_at"), *carried)
