"""Run log that records the row count of each logged run, partitioned by year."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quotekeep.jobs.runs import with_row_counts
from quotekeep.session import create_local_df

# Transform job modes, as they appear in run records and on the command line.
ONLY_TRANSFORM = "only_trans"
ADD_LOG = "add_log"
MODES = (ONLY_TRANSFORM, ADD_LOG)

_LOG_SCHEMA = "log_year int, num_of_rows bigint"


def default_log_path(data_folder: str) -> str:
    """Return the path of the ``logfiles`` folder next to the data folder."""
    return posixpath.join(posixpath.dirname(data_folder.rstrip("/")), "logfiles")


def append_entries(entries: DataFrame, log_path: str) -> None:
    """Append log entries as new files, without reading or rewriting existing ones."""
    entries.write.mode("append").partitionBy("log_year").csv(log_path, header=True)


def log_run(spark: SparkSession, log_path: str, year: int, row_count: int) -> None:
    """Append the log entry for a single run."""
    append_entries(create_local_df(spark, [(year, row_count)], _LOG_SCHEMA), log_path)


def build_log_entries(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Build an entry for each run in logging mode that received rows, using its start year as ``log_year``."""
    logged_runs_df = with_row_counts(runs.filter(col("run_mode") == ADD_LOG), records)
    return logged_runs_df.filter(col("row_count") > 0).select(
        F.year("started_at").alias("log_year"), col("row_count").alias("num_of_rows")
    )


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the log entries for all years."""
    return spark.read.csv(log_path, _LOG_SCHEMA, header=True).select(
        "log_year", "num_of_rows"
    )
