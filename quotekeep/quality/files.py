"""Data quality checks for landed raw CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    trim,
    when,
)

from quotekeep.functions.csv_text import csv_fields
from quotekeep.functions.parsing import is_blank, parse_decimal, parse_integer
from quotekeep.schema import RAW_COLUMNS
from quotekeep.sources.csv_files import header_names, explode_lines, split_files


def check_layout(files_df: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns and count lines with the wrong field count."""
    actual_columns = col("names")
    expected_columns = lit(list(RAW_COLUMNS))
    extra_columns = F.filter(actual_columns, lambda name: ~name.isin(*RAW_COLUMNS))
    malformed_lines = F.filter(
        "lines", lambda line: size(csv_fields(line)) != size(actual_columns)
    )
    return (
        split_files(files_df)
        .withColumn("names", header_names())
        .select(
            "file_id",
            array_join(array_except(expected_columns, actual_columns), ",").alias(
                "missing_columns"
            ),
            array_join(extra_columns, ",").alias("extra_columns"),
            (
                array_intersect(actual_columns, expected_columns)
                != array_intersect(expected_columns, actual_columns)
            ).alias("reordered"),
            size("lines").cast("long").alias("data_lines"),
            size(malformed_lines).cast("long").alias("bad_lines"),
        )
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, using all of its values.

    ``loses_zeros`` flags columns that would lose leading zeros if read as integers.
    """
    # Include the header line so that columns with no values are still reported.
    split_df = split_files(files_df).select(
        "file_id", "file_path", "header", col("records").alias("lines")
    )
    cells_df = (
        explode_lines(split_df, files_df)
        # Null out the fields of malformed lines. A filter would be pushed down and split each line twice.
        .withColumn("fields", when(size("fields") == size("header"), col("fields")))
        .select(
            "file_id",
            "line_no",
            "header",
            posexplode_outer("fields").alias("position", "cell"),
        )
        .filter(isnotnull("position"))
    )
    cell = col("cell")
    is_value = (col("line_no") > 1) & ~is_blank(cell)
    type_rank = (
        when(parse_integer(cell).isNotNull(), 1)
        .when(parse_decimal(cell).isNotNull(), 2)
        .otherwise(3)
    )
    column_no = (col("position") + 1).alias("column_no")
    column_name = get("header", "position")
    column_stats_df = cells_df.groupBy(
        "file_id", column_no, column_name.alias("column_name")
    ).agg(
        count_if(is_value).alias("value_count"),
        F.max(when(is_value, type_rank)).alias("widest"),
        count_if(is_value & ltrim(cell).startswith("0") & (trim(cell) != "0")).alias(
            "zero_led"
        ),
    )
    inferred_type = (
        when(col("widest") == 1, "INTEGER")
        .when(col("widest") == 2, "FLOAT")
        .otherwise("STRING")
    )
    loses_zeros = (inferred_type == "INTEGER") & (col("zero_led") > 0)
    return column_stats_df.withColumns(
        {"inferred_type": inferred_type, "loses_zeros": loses_zeros}
    ).drop("widest", "zero_led")
