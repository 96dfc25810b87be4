"""Daily pipeline: extract API responses to raw CSV, transform and aggregate them, and load the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotekeep.jobs.extract import LandingResult, extract
from quotekeep.operators.upsert import get_partition_values
from quotekeep.session import cached, run_concurrently
from quotekeep.sources.csv_folders import write_csv
from quotekeep.sources.table import Table
from quotekeep.warehouse.records import typed_quotes
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.warehouse.sums import price_sums
from quotekeep.workspace import join_path


def run_daily(payloads: DataFrame, warehouse: Table, folder: str) -> None:
    """Load API responses for any number of days into the warehouse.

    A quote's load time is its fetch time rather than the time of this run, so reruns are idempotent.
    Each stage's output is kept under ``folder``: ``raw``, ``refused``, ``transformed`` and
    ``aggregated``. All are partitioned by request date, and a run overwrites only its own partitions.

    Raises:
        EmptyInputError: No payload contains a record. Nothing is written.
    """
    spark = warehouse.spark
    transformed_folder = join_path(folder, "transformed")
    landing = extract(
        payloads,
        join_path(folder, "raw"),
        join_path(folder, "refused"),
        keep_fetch_time=True,
    )
    with cached(
        typed_quotes(landing.read(spark), col("fetched_at"), "request_date")
    ) as quotes_df:
        # This action also materializes the cache. Otherwise both concurrent writers would parse the raw files.
        dates = get_partition_values(quotes_df, "basdt")
        sums_df = price_sums(quotes_df, "request_date")
        run_concurrently(
            spark,
            lambda: write_csv(
                quotes_df, transformed_folder, partition_by="request_date"
            ),
            lambda: write_csv(
                sums_df, join_path(folder, "aggregated"), partition_by="request_date"
            ),
        )
    StagedMerge(warehouse).run(
        LandingResult(transformed_folder, quotes_df.schema, landing.dates).read(spark),
        dates,
    )
