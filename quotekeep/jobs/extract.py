"""Extract records from landed API responses and write them as raw CSV."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from quotekeep.errors import EmptyInputError
from quotekeep.session import cached, run_concurrently
from quotekeep.sources.csv_folders import date_partition_folder, read_csv, write_csv
from quotekeep.sources.files import list_files
from quotekeep.sources.payloads import (
    parse_payloads,
    explode_payload_records,
    get_payloads_without_records,
)
from quotekeep.workspace import join_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """The output of one run in a folder partitioned by request date."""

    folder: str
    schema: StructType
    dates: frozenset[date | None]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this run's partitions without listing those written by other runs."""
        partition_paths = [
            join_path(self.folder, date_partition_folder("request_date", day))
            for day in self.dates
        ]
        return read_csv(spark, self.folder, self.schema, partition_paths)


def extract(
    payloads: DataFrame,
    raw_folder: str,
    report_folder: str,
    keep_fetch_time: bool = False,
) -> LandingResult:
    """Write the records verbatim, partitioned by request date. A rerun overwrites only its own partitions.

    Payloads without records are listed in ``report_folder`` with the reason, also partitioned by request date.

    Raises:
        EmptyInputError: No payload contains a record. Nothing is written.
    """
    passthrough_columns = (
        ("request_date", "fetched_at") if keep_fetch_time else ("request_date",)
    )
    with cached(parse_payloads(payloads).drop("page_no", "total_count")) as parsed_df:
        status_counts = (
            parsed_df.groupBy("request_date", "status")
            .agg(count("*").alias("payloads"))
            .collect()
        )
        dates = frozenset(
            row.request_date for row in status_counts if row.status == "ok"
        )
        rejected_count = sum(
            row.payloads for row in status_counts if row.status != "ok"
        )
        if not dates:
            statuses = sorted({row.status for row in status_counts})
            raise EmptyInputError(
                f"none of {rejected_count} payloads holds a record: {statuses}"
            )
        if rejected_count:
            log.warning(
                "%d payloads hold no records; see %s", rejected_count, report_folder
            )

        records_df = explode_payload_records(parsed_df, *passthrough_columns)
        rejected_df = get_payloads_without_records(parsed_df)
        dates_without_rejects = dates - {
            row.request_date for row in status_counts if row.status != "ok"
        }
        run_concurrently(
            payloads.sparkSession,
            lambda: write_csv(records_df, raw_folder, partition_by="request_date"),
            lambda: write_csv(rejected_df, report_folder, partition_by="request_date"),
            lambda: _clear_reject_reports(
                rejected_df.limit(0), report_folder, dates_without_rejects
            ),
        )
    return LandingResult(raw_folder, records_df.schema, dates)


def _clear_reject_reports(
    empty_df: DataFrame, report_folder: str, dates: frozenset[date | None]
) -> None:
    """Overwrite the reject reports left by earlier runs for ``dates`` with empty ones."""
    if dates:
        partition_names = ",".join(
            date_partition_folder("request_date", day) for day in dates
        )
        report_files = list_files(
            empty_df.sparkSession, join_path(report_folder, f"{{{partition_names}}}")
        )
        for partition_name in {file.split("/")[-2] for file in report_files}:
            write_csv(empty_df, join_path(report_folder, partition_name))
