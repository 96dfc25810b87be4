"""Line-by-line parsing of landed CSV files, represented as ``(file_path, body)`` rows.

Invalid files and lines are never dropped: they keep their original text and get a reject reason.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    floor,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from quotekeep.functions import parsing
from quotekeep.functions.conditions import concat_true_condition_names
from quotekeep.functions.csv_text import (
    csv_fields,
    split_csv_records,
    has_unclosed_quote,
)
from quotekeep.operators.joins import broadcast_if_small
from quotekeep.schema import FIGURES, KEY
from quotekeep.sources.spreading import repartition_if_small
from quotekeep.workspace import stored

REQUIRED_COLUMNS = (*KEY, *FIGURES)
REJECT_COLUMNS = ("file_path", "line_no", "reject_reason", "rejected_text")

_LINES_PER_CHUNK = 4096
_PARSERS = {
    StringType(): parsing.empty_to_null,
    LongType(): parsing.parse_integer,
    DoubleType(): parsing.parse_decimal,
    DateType(): parsing.parse_iso_date,
    TimestampNTZType(): parsing.parse_offset_timestamp,
}


def path_matches(pattern: str) -> Column:
    """Return whether ``file_path`` matches a glob. ``**`` matches across slashes; ``*`` does not."""
    regex = re.escape(pattern).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
    return col("file_path").rlike(rf"(?s)^{regex}\z")


def split_files(files_df: DataFrame, pattern: str = "**.csv") -> DataFrame:
    """Split files matching ``pattern`` into all ``records``, the ``header`` fields and the data ``lines``."""
    records = col("records")
    header = when(size(records) > 0, csv_fields(records[0])).otherwise(array())
    return (
        repartition_if_small(files_df, "file_path")
        .filter(path_matches(pattern))
        .withColumn("records", split_csv_records(coalesce("body", lit(""))))
        .withColumns({"header": header, "lines": F.slice(records, 2, size(records))})
    )


def header_names() -> Column:
    """Return the header fields of a split file, lowercased to match column names."""
    return transform("header", lambda name: lower(name))


def explode_lines(split_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Explode the ``lines`` split from ``files_df`` into rows of ``line_no``, ``line`` and ``fields``.

    When a single file could dominate the input, its lines are repartitioned across cores.
    """
    # An inner explode makes Spark infer a filter that would split every body a second time.
    lines_df = (
        split_df.select("*", posexplode_outer("lines").alias("line_no", "line"))
        .drop("lines")
        .filter(isnotnull("line"))
    )
    chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
    return repartition_if_small(
        lines_df, "file_path", chunk_id, scan=files_df
    ).withColumns({"line_no": col("line_no") + 1, "fields": csv_fields(col("line"))})


def parse_lines_by_header(files_df: DataFrame) -> DataFrame:
    """Parse raw file lines into string columns, locating each column by the file's own header.

    A file missing a required column is rejected entirely. A line is rejected if its field count differs from the header's.
    """
    header_columns = col("names")
    required_columns = lit(list(REQUIRED_COLUMNS))
    split_df = (
        split_files(files_df)
        .withColumn("names", header_names())
        .withColumn(
            "missing", array_join(array_except(required_columns, header_columns), ",")
        )
    )
    has_required_columns = col("missing") == ""
    file_lines_df = split_df.select(
        "file_path",
        "missing",
        size(header_columns).alias("width"),
        transform(
            required_columns,
            lambda name: array_position(header_columns, name).cast("int") - 1,
        ).alias("at"),
        when(has_required_columns, col("lines"))
        .otherwise(array("body"))
        .alias("lines"),
    )
    reject_reason = when(
        ~has_required_columns, concat(lit("missing columns: "), "missing")
    ).otherwise(_field_count_error(col("width")))
    value_columns = (
        get("fields", col("at")[i]).alias(name)
        for i, name in enumerate(REQUIRED_COLUMNS)
    )
    return _with_reject_columns(
        explode_lines(file_lines_df, files_df), reject_reason
    ).select(*REJECT_COLUMNS, *value_columns)


def parse_lines_by_position(
    files_df: DataFrame, schema: StructType, pattern: str
) -> DataFrame:
    """Parse transformed file lines into ``schema`` by position. Empty fields become null.

    A line is rejected entirely if it has the wrong field count or a value that is invalid for its column.
    """
    lines_df = explode_lines(
        split_files(files_df, pattern).select("file_path", "lines"), files_df
    )
    return _parse_fields(lines_df, schema).select(*REJECT_COLUMNS, *schema.names)


def read_lines_by_position(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like ``parse_lines_by_position``, but read from storage so that large files can be split across tasks.

    This requires a stricter dialect: every line break ends a record, and lines with an unclosed quote are
    rejected. Files are parsed once, and line numbers are then derived from the row count of each split.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        col("value") != ""
    )
    lines_df = lines_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        csv_fields(col("value")).alias("fields"),
    )
    lines_df = _parse_fields(
        lines_df, schema, when(has_unclosed_quote(col("line")), "a quote is not closed")
    )
    lines_df = stored(lines_df.drop("line", "fields", "filled"))
    preceding_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    ) - count("*")
    split_offsets_df = broadcast_if_small(
        lines_df.groupBy("file_path", "split").agg(
            (preceding_line_count - F.min("serial")).alias("shift")
        )
    )
    numbered_df = lines_df.join(split_offsets_df, ["file_path", "split"]).withColumn(
        "line_no", col("serial") + col("shift")
    )
    return numbered_df.filter(col("line_no") > 0).select(*REJECT_COLUMNS, *schema.names)


def _parse_fields(
    lines_df: DataFrame, schema: StructType, *priority_reasons: Column
) -> DataFrame:
    # The lambda disables whole-stage codegen for the parsers, which would produce a method too large for the JIT.
    value_columns = {"filled": transform("fields", lambda text: text != "")}
    error_conditions = {}
    for position, field in enumerate(schema):
        value_columns[field.name] = _PARSERS[field.dataType](get("fields", position))
        error_conditions[field.name] = isnull(field.name) & (
            get("filled", position) | lit(not field.nullable)
        )
    invalid_column_names = parsing.empty_to_null(
        concat_true_condition_names(error_conditions)
    )
    reject_reason = coalesce(
        *priority_reasons,
        _field_count_error(lit(len(schema))),
        concat(lit("unreadable values: "), invalid_column_names),
    )
    return _with_reject_columns(lines_df.withColumns(value_columns), reject_reason)


def get_accepted_rows(lines_df: DataFrame) -> DataFrame:
    """Return the value columns of the lines that were not rejected."""
    return lines_df.filter(isnull("reject_reason")).drop(*REJECT_COLUMNS)


def rejected(lines_df: DataFrame) -> DataFrame:
    """Return the location, reject reason and original text of each rejected file or line."""
    return lines_df.filter(isnotnull("reject_reason")).select(*REJECT_COLUMNS)


def _field_count_error(expected_count: Column) -> Column:
    actual_count = size("fields")
    return when(
        actual_count != expected_count,
        format_string("%d fields instead of %d", actual_count, expected_count),
    )


def _with_reject_columns(lines_df: DataFrame, reject_reason: Column) -> DataFrame:
    rejected_text = when(isnotnull("reject_reason"), col("line"))
    return lines_df.withColumn("reject_reason", reject_reason).withColumn(
        "rejected_text", rejected_text
    )
