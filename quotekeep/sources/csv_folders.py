"""Read and write folders of CSV files with headers, using Spark's built-in CSV source.

The options make round trips lossless. Unlike Spark's defaults, they preserve leading and trailing spaces,
quotes, line breaks and microseconds. Timestamps are written with the market's UTC offset.
"""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from quotekeep.errors import JobError
from quotekeep.functions.clock import to_instant, to_market_time
from quotekeep.functions.formatting import format_without_exponent
from quotekeep.schema import MARKET_TIME_ZONE, SOURCE_FIELDS, column_name
from quotekeep.sources.files import list_files

# Multiline CSV files are not splittable, so cap their size.
_MAX_ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_HEADERS = {column_name(field): field for field in (*SOURCE_FIELDS, "update")}
# Matches the CSV part files that Spark writes.
_PART_FILE_PATTERN = re.compile(r".*/part-\d+-[0-9a-f-]{36}[^/]*\.csv")


def write_csv(rows: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Overwrite ``folder``, or only the partitions present in ``rows`` if ``partition_by`` is set.

    A full overwrite is allowed only if every non-hidden file in the folder is a Spark CSV part file.
    """
    if not partition_by and not all(
        map(_PART_FILE_PATTERN.fullmatch, list_files(rows.sparkSession, folder))
    ):
        raise JobError(
            f"{folder} holds files that are not earlier output, and is left as it is"
        )
    rows = rows.withColumns(
        {name: to_instant(col(name)) for name in _get_timestamp_columns(rows.schema)}
    )
    rows = rows.withColumns(
        {
            name: format_without_exponent(col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    writer = rows.withColumnsRenamed(_HEADERS).write.options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
        timeZone=MARKET_TIME_ZONE,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.mode("overwrite").csv(folder)


def date_partition_folder(column: str, partition_date: date | None) -> str:
    """Return the name of the partition folder that ``write_csv`` uses for a date."""
    return f"{column}={partition_date or '__HIVE_DEFAULT_PARTITION__'}"


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    subfolders: Collection[str] = (),
) -> DataFrame:
    """Read the output of ``write_csv``, failing on any header or value that does not match ``schema``.

    If ``subfolders`` is given, only those folders are listed and read.
    """
    timestamp_columns = _get_timestamp_columns(schema)
    file_schema = StructType()
    for field in schema:
        data_type = (
            TimestampType() if field.name in timestamp_columns else field.dataType
        )
        file_schema.add(_HEADERS.get(field.name, field.name), data_type)
    reader = spark.read.schema(file_schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        pathGlobFilter="*.csv",
    )
    rows = reader.option("basePath", folder).csv(sorted(subfolders) or folder)
    rows = rows.select(*file_schema.names).toDF(*schema.names)
    return rows.withColumns(
        {name: to_market_time(col(name)) for name in timestamp_columns}
    )


def scan_uniform_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read CSV files that share the same header and have no multiline values.

    These files are splittable, so they can be of any size. Columns are strings unless
    ``infer_types`` is set, which costs an extra pass and turns ``005930`` into 5930.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
        inferSchema=infer_types,
    )
    rows = reader.csv(path, pathGlobFilter="*.csv", recursiveFileLookup=True)
    return rows.toDF(*map(column_name, rows.columns))


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]
