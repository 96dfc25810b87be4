"""Transform raw CSV files into warehouse-schema rows and aggregated price sums, both written as CSV."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from quotekeep.errors import EmptyInputError
from quotekeep.functions.clock import market_now, market_time_literal
from quotekeep.functions.formatting import format_plain_number
from quotekeep.functions.parsing import parse_integer
from quotekeep.jobs import run_log
from quotekeep.schema import PRICES, QUOTE_SCHEMA
from quotekeep.session import cached, run_concurrently
from quotekeep.sources import csv_files
from quotekeep.sources.csv_folders import read_csv, write_csv
from quotekeep.warehouse.records import typed_quotes, parse_raw_column
from quotekeep.warehouse.sums import price_sums
from quotekeep.workspace import join_path

log = logging.getLogger(__name__)


def compute_price_sums(records: DataFrame, load_time: datetime) -> DataFrame:
    """Sum the prices of raw records by market and date. The date stays an integer, such as 20240102."""
    prices_df = records.select(
        parse_integer(col("basdt")).alias("basdt"),
        *(parse_raw_column(column).alias(column) for column in ("mrktctg", *PRICES)),
    )
    return price_sums(prices_df).withColumns(
        {"update_ts": market_time_literal(load_time), "modified": lit("")}
    )


@dataclass(frozen=True)
class TransformJob:
    """Configure and run the transform job. The three outputs are subfolders of ``folder`` and are overwritten.

    Attributes:
        mode: ``add_log`` also appends the row count to the run log; ``only_trans`` does not.
        log_path: location of the run log. Defaults to a ``logfiles`` folder next to ``folder``.
        name_markets: include the market column in the aggregated output. The existing format omits it.
    """

    folder: str
    transformed: str = "transformed"
    aggregated: str = "aggregated"
    rejected: str = "rejected"
    mode: str = run_log.ONLY_TRANSFORM
    log_path: str | None = None
    name_markets: bool = False

    def __post_init__(self):
        if self.mode not in run_log.MODES:
            raise ValueError(f"mode must be one of {run_log.MODES}, not {self.mode!r}")

    def run_on_files(self, files: DataFrame, load_time: datetime | None = None) -> int:
        """Transform ``(file_path, body)`` rows, parsing each file once, and also write the rejected lines."""
        with cached(csv_files.parse_lines_by_header(files)) as lines_df:
            rejected_output = {self.rejected: csv_files.rejected(lines_df)}
            return self._run(
                csv_files.get_accepted_rows(lines_df), load_time, rejected_output
            )

    def run_on_records(
        self, records: DataFrame, load_time: datetime | None = None
    ) -> int:
        """Transform records that are already split into columns, regardless of the column types."""
        # A single fractional value makes schema inference type an entire price column as double.
        formatted_doubles = {
            name: format_plain_number(col(name))
            for name, dtype in records.dtypes
            if dtype == "double"
        }
        string_df = records.withColumns(formatted_doubles).select(
            [col(name).cast("string") for name in csv_files.REQUIRED_COLUMNS]
        )
        with cached(string_df):
            return self._run(string_df, load_time, {})

    def read_transformed(self, spark: SparkSession) -> DataFrame:
        """Read the job's transformed output."""
        return read_csv(spark, join_path(self.folder, self.transformed), QUOTE_SCHEMA)

    def read_aggregated(self, spark: SparkSession) -> DataFrame:
        """Read the job's aggregated output, restoring empty ``modified`` values that the CSV reader parses as null."""
        sums_df = read_csv(
            spark, join_path(self.folder, self.aggregated), self._sums_schema()
        )
        return sums_df.fillna({"modified": ""})

    def _run(
        self,
        records: DataFrame,
        load_time: datetime | None,
        extra_outputs: dict[str, DataFrame],
    ) -> int:
        spark = records.sparkSession
        load_time = load_time or market_now()
        row_count = records.count()
        if not row_count:
            raise EmptyInputError("the raw input holds no usable line")
        outputs = extra_outputs | {
            self.transformed: typed_quotes(records, market_time_literal(load_time)),
            self.aggregated: compute_price_sums(records, load_time).select(
                *self._sums_schema().names
            ),
        }
        run_concurrently(
            spark,
            *(
                partial(write_csv, df, join_path(self.folder, name))
                for name, df in outputs.items()
            ),
        )
        log.info("transformed %d rows", row_count)
        if self.mode == run_log.ADD_LOG:
            log_path = self.log_path or run_log.default_log_path(self.folder)
            run_log.log_run(spark, log_path, load_time.year, row_count)
        return row_count

    def _sums_schema(self) -> StructType:
        schema = StructType(
            [StructField(name, LongType()) for name in ("basdt", *PRICES)]
        )
        schema.add("update_ts", TimestampNTZType()).add("modified", StringType())
        return schema.add("mrktctg", StringType()) if self.name_markets else schema
