"""A multi-step merge that can be resumed from persisted state alone.

A plain upsert backs up only the existing rows it is about to replace, so a retry needs the original
batch. Here the incoming rows are also written to the staging table and kept until the merge completes.
The input is read only once and does not need to be available on restart.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from quotekeep.functions.conditions import null_safe_isin
from quotekeep.operators.upsert import get_partition_values
from quotekeep.operators.versions import newest
from quotekeep.schema import QUOTE_COLUMNS, QUOTE_SCHEMA
from quotekeep.session import create_local_df
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import QUOTE_VERSIONS


class StagedMerge:
    """Merges quotes into ``warehouse`` through a staging table that it creates and manages."""

    def __init__(self, warehouse: Table):
        self.warehouse = warehouse
        self.staging = warehouse.staging

    def run(
        self, quotes: DataFrame, batch_dates: set[date | None] | None = None
    ) -> None:
        """Merge ``quotes`` along with any rows left in staging by an interrupted run."""
        self.stage(quotes, batch_dates)
        self.publish()
        self.staging.drop()

    def finish(self) -> None:
        """Complete any interrupted write so that its leftover rows cannot reappear later."""
        self.warehouse.recover()
        if self.staging.was_written():
            self.run(create_local_df(self.warehouse.spark, [], QUOTE_SCHEMA))

    def stage(
        self, quotes: DataFrame, batch_dates: set[date | None] | None = None
    ) -> set[date | None]:
        """Append the incoming rows to staging, followed by the existing warehouse rows for every staged date.

        If all dates in ``quotes`` are already known, pass them as ``batch_dates`` to avoid an extra scan.
        """
        self.warehouse.create_if_absent(QUOTE_SCHEMA)
        self.warehouse.recover()
        may_have_leftover_rows = self.staging.create_if_absent(QUOTE_SCHEMA)
        if may_have_leftover_rows and batch_dates is not None:
            batch_dates = batch_dates | get_partition_values(
                self.staging.read(), "basdt"
            )
        self.staging.append(quotes.select(*QUOTE_COLUMNS))
        dates = (
            get_partition_values(self.staging.read(), "basdt")
            if batch_dates is None
            else batch_dates
        )
        self.staging.append(self.warehouse.read_partitions(dates))
        return dates

    def publish(self, dates: Collection[date | None] | None = None) -> None:
        """Overwrite the partitions for ``dates`` (default: all staged dates) with the latest record per key."""
        staged_df = self.staging.read()
        publish_df = (
            staged_df
            if dates is None
            else staged_df.filter(null_safe_isin("basdt", dates))
        )
        self.warehouse.replace_partitions(newest(publish_df, QUOTE_VERSIONS))
