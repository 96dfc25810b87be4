"""Rebuild the warehouse from a landing folder of API responses and raw CSV files.

Landed files are named ``<load time>@<anything>.json`` or ``.csv``. The load time is encoded in the file
name because modification times do not survive copies or restores from backup.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    regexp_extract,
    substring_index,
    translate,
    xxhash64,
)

from quotekeep.errors import EmptyInputError
from quotekeep.operators.versions import newest
from quotekeep.session import cached, run_concurrently
from quotekeep.sources import csv_files
from quotekeep.sources.csv_folders import write_csv
from quotekeep.sources.files import list_file_paths_df, read_whole_files
from quotekeep.sources.payloads import parse_payloads, explode_payload_records
from quotekeep.sources.stores import find_files
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import QUOTE_VERSIONS
from quotekeep.warehouse.records import typed_quotes
from quotekeep.workspace import join_path


def build_landing_file_name(
    load_time_col: str, file_id_col: str, extension: str
) -> Column:
    """Build a ``name`` column with each row's landing file path, in a subfolder for its load date."""
    timestamp = translate(col(load_time_col).cast("string"), " :", "T_")
    return format_string(
        f"%s/%s@%s.{extension}",
        substring_index(timestamp, "T", 1),
        timestamp,
        file_id_col,
    ).alias("name")


def rebuild_warehouse(
    warehouse: Table, landing_folder: str, report_folder: str
) -> None:
    """Overwrite the whole warehouse with the latest record for each quote in the landed files.

    Two reports are written under ``report_folder``: ``rejected`` holds invalid CSV files and lines, and
    ``without_records`` lists every file that yielded no records. Both include the reason.

    Raises:
        EmptyInputError: No file contains a record. Nothing is written.
    """
    spark = warehouse.spark
    file_listing = find_files(spark, landing_folder)
    paths_df = list_file_paths_df(spark, landing_folder, file_listing)
    if paths_df.isEmpty():
        raise EmptyInputError(f"nothing has landed in {landing_folder}")
    files_df = read_whole_files(spark, landing_folder, file_listing).select(
        "file_path", "body"
    )
    payloads_df = files_df.filter(csv_files.path_matches("**.json")).withColumn(
        "payload_id", xxhash64("file_path")
    )
    with cached(parse_payloads(payloads_df)) as responses_df, cached(
        csv_files.parse_lines_by_header(files_df)
    ) as lines_df:
        columns = "file_path", *csv_files.REQUIRED_COLUMNS
        valid_lines_df = lines_df.filter(isnull("reject_reason"))
        records_df = (
            explode_payload_records(responses_df, "file_path")
            .select(*columns)
            .union(valid_lines_df.select(*columns))
        )
        if not records_df.count():
            raise EmptyInputError(f"no file in {landing_folder} holds a record")

        statuses_df = responses_df.select("file_path", "status").union(
            valid_lines_df.select("file_path", lit("ok")).distinct()
        )
        without_records_df = (
            paths_df.join(statuses_df, "file_path", "left")
            .fillna("no usable line")
            .filter(col("status") != "ok")
        )
        run_concurrently(
            spark,
            lambda: warehouse.overwrite(
                newest(
                    typed_quotes(records_df, _parse_file_load_time()), QUOTE_VERSIONS
                )
            ),
            lambda: write_csv(
                csv_files.rejected(lines_df), join_path(report_folder, "rejected")
            ),
            lambda: write_csv(
                without_records_df, join_path(report_folder, "without_records")
            ),
        )


def _parse_file_load_time() -> Column:
    """Parse the load time from the file name. Records without one rank last during deduplication."""
    return translate(
        regexp_extract("file_path", r"/([^/@]+)@[^/]*\z", 1), "_", ":"
    ).try_cast("timestamp_ntz")
