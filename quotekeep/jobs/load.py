"""Load transformed CSV files into the warehouse, either incrementally by date partition or as a full rewrite."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull, lit

from quotekeep.operators.joins import null_safe_join
from quotekeep.schema import (
    QUOTE_COLUMNS,
    QUOTE_SCHEMA,
    WAREHOUSE_DESCRIPTOR,
    Descriptor,
    schema_from_descriptor,
)
from quotekeep.session import cached, run_concurrently
from quotekeep.sources import csv_files
from quotekeep.sources.csv_folders import write_csv
from quotekeep.sources.files import list_file_paths_df
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import merge_quotes
from quotekeep.warehouse.staging import StagedMerge

TRANSFORMED_FILES_GLOB = "transformed/*/*.csv"
_RECEIPT_COUNT_COLUMNS = ("accepted_lines", "rejected_lines", "winning_lines")


def bulk_load(
    warehouse: Table,
    pattern: str,
    rejects_folder: str,
    descriptor: Descriptor = WAREHOUSE_DESCRIPTOR,
) -> DataFrame:
    """Merge the transformed files matching the glob ``pattern``, rewriting only the affected date partitions.

    Files are read in splits, so they can be any size. Malformed lines are written to ``rejects_folder``.
    Returns one row per ``file_path``, including empty files, with the number of lines that were accepted, were
    rejected, and match a warehouse row after the merge. Reloading the same files is idempotent.
    """
    files_df = list_file_paths_df(warehouse.spark, pattern)
    if files_df.isEmpty():
        return files_df.withColumns(
            dict.fromkeys(_RECEIPT_COUNT_COLUMNS, lit(0).cast("long"))
        )
    lines_df = csv_files.read_lines_by_position(
        warehouse.spark, pattern, schema_from_descriptor(descriptor)
    )
    dates, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_quotes(warehouse, csv_files.get_accepted_rows(lines_df)),
        lambda: write_csv(csv_files.rejected(lines_df), rejects_folder),
    )

    is_accepted = isnull("reject_reason")
    line_counts_df = lines_df.groupBy("file_path").agg(
        count_if(is_accepted), count_if(~is_accepted)
    )
    # Pre-aggregate so that duplicates from repeatedly polling an item enter the join as a single row.
    candidates_df = (
        lines_df.filter(is_accepted).groupBy("file_path", *QUOTE_COLUMNS).count()
    )
    matched_df = null_safe_join(
        candidates_df, warehouse.read_partitions(dates), QUOTE_COLUMNS, "semi"
    )
    matched_counts_df = matched_df.groupBy("file_path").sum("count")
    receipts_df = files_df.join(line_counts_df, "file_path", "left").join(
        matched_counts_df, "file_path", "left"
    )
    return receipts_df.toDF("file_path", *_RECEIPT_COUNT_COLUMNS).fillna(0)


def load_to_staging(
    staging: Table,
    existing_df: DataFrame,
    files_df: DataFrame,
    rejects_folder: str,
    pattern: str = TRANSFORMED_FILES_GLOB,
    descriptor: Descriptor = WAREHOUSE_DESCRIPTOR,
) -> None:
    """Load ``existing_df`` and the lines of the files matching ``pattern`` into ``staging``.

    Previously staged data is overwritten, and rows are not deduplicated. Lines that do not match
    the descriptor are written to ``rejects_folder`` with their source file and reject reason.
    """
    schema = schema_from_descriptor(descriptor)
    with cached(
        csv_files.parse_lines_by_position(files_df, schema, pattern)
    ) as lines_df:
        run_concurrently(
            staging.spark,
            lambda: staging.overwrite(existing_df),
            lambda: write_csv(csv_files.rejected(lines_df), rejects_folder),
        )
        staging.append(csv_files.get_accepted_rows(lines_df))


def reload_warehouse(
    warehouse: Table,
    files_df: DataFrame,
    rejects_folder: str,
    pattern: str = TRANSFORMED_FILES_GLOB,
    descriptor: Descriptor = WAREHOUSE_DESCRIPTOR,
) -> None:
    """Stage the files, then overwrite the whole warehouse with the latest row for each staged quote.

    This rewrites the full history, so it also deduplicates existing partitions. The daily job,
    by contrast, rewrites only the date partitions present in its input.
    """
    merge = StagedMerge(warehouse)
    warehouse.create_if_absent(QUOTE_SCHEMA)
    merge.finish()
    load_to_staging(
        merge.staging, warehouse.read(), files_df, rejects_folder, pattern, descriptor
    )
    merge.publish()
    merge.staging.drop()
