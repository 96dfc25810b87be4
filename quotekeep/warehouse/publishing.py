"""Write-audit-publish: merge into a test table first, and publish only the dates that pass an audit."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from quotekeep.functions.conditions import all_not_null
from quotekeep.operators.upsert import get_partition_values
from quotekeep.operators.versions import newest
from quotekeep.schema import KEY, QUOTE_SCHEMA
from quotekeep.sources.table import Table
from quotekeep.warehouse.history import union_versions
from quotekeep.warehouse.quotes import QUOTE_VERSIONS, compute_control_totals
from quotekeep.warehouse.staging import StagedMerge

_COUNT_COLUMNS = ("tested_rows", "faulty_rows", "row_count")


def audit_and_publish(
    test: Table, production: Table, staged_df: DataFrame, max_invalid_ratio: Fraction
) -> DataFrame:
    """Merge ``staged_df`` with the matching ``production`` dates into ``test``, and publish each passing date in full.

    A date passes if at most ``max_invalid_ratio`` of its merged rows are invalid. Failing dates are not written
    to production, and their rows stay in ``test`` until the next run. Returns one row per date in either
    table, with its status (``published``, ``held`` or ``untouched``) and control totals of both tables.
    """
    production.create_if_absent(QUOTE_SCHEMA)
    StagedMerge(production).finish()
    existing_df = production.read_partitions(get_partition_values(staged_df, "basdt"))
    test.overwrite(newest(union_versions(existing_df, staged_df), QUOTE_VERSIONS))
    audit_df = _audit_dates(test.read(), max_invalid_ratio)
    passed_dates = get_partition_values(
        audit_df.filter(col("status") == "published"), "basdt"
    )
    production.rewrite_partitions(passed_dates, test.read_partitions(passed_dates))

    combined_df = audit_df.unionByName(
        compute_control_totals(production.read(), "basdt"), allowMissingColumns=True
    )
    return combined_df.groupBy("basdt").agg(
        coalesce(F.max("status"), lit("untouched")).alias("status"),
        *(zeroifnull(F.max(name)).alias(name) for name in _COUNT_COLUMNS),
        F.max("clpr_sum").alias("clpr_sum"),
    )


def _audit_dates(merged_df: DataFrame, max_invalid_ratio: Fraction) -> DataFrame:
    """Audit each date. A row is invalid if its key or closing price is null, or its values are out of range."""
    is_out_of_range = (
        (col("clpr") <= 0) | (col("trqu") < 0) | (col("hipr") < col("lopr"))
    )
    total_count = count("*")
    invalid_count = count_if(~all_not_null(*KEY, "clpr") | is_out_of_range)
    passes_audit = (
        invalid_count * max_invalid_ratio.denominator
        <= total_count * max_invalid_ratio.numerator
    )
    status = when(passes_audit, "published").otherwise("held").alias("status")
    return merged_df.groupBy("basdt").agg(
        status, total_count.alias("tested_rows"), invalid_count.alias("faulty_rows")
    )
