"""Dataset readers and table helpers shared by the query plans."""

from pyspark.sql import DataFrame, SparkSession

from quotekeep.sources.datasets import read_dataset
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import quote_table
from quotekeep.workspace import Workspace


def history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quote history, which has one row per key."""
    return read_dataset(spark, folder, "quote_history")


def read_staged_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed rows staged for merging, with their ``batch_id``."""
    return read_dataset(spark, folder, "staged_quotes")


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw, untyped records, with their ``run_id``."""
    return read_dataset(spark, folder, "raw_quotes")


def read_fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fetch runs, one row per attempt to fetch a date."""
    return read_dataset(spark, folder, "load_runs")


def create_warehouse(workspace: Workspace, folder: str, name: str = "quotes") -> Table:
    """Create a warehouse table in the workspace, seeded with the quote history from ``folder``."""
    warehouse = quote_table(workspace.spark, workspace.table_name(name))
    warehouse.append(history(workspace.spark, folder))
    return warehouse


def stored(df: DataFrame, name: str, **table_options) -> DataFrame:
    """Write ``df`` to a table in a new workspace and read it back."""
    table = Table(
        df.sparkSession, Workspace(df.sparkSession).table_name(name), **table_options
    )
    table.overwrite(df)
    return table.read()
