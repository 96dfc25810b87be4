"""Replay a stored table as a stream, to rebuild a streaming job's tables from an archive."""

import math
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from quotekeep.session import run_concurrently
from quotekeep.workspace import join_path


class StreamReplay:
    """Split ``rows`` by ``arrival_column`` into deliveries that are written to the ``inbox`` directory in order.

    Each delivery covers a range of arrival values, so if the archive was written in arrival order, its scan
    skips the files of other deliveries. Rows with a null arrival go into the first delivery.
    """

    def __init__(
        self, rows: DataFrame, arrival_column: str, inbox: str, deliveries: int
    ):
        self._rows = rows
        self._inbox = inbox
        self._ranges = build_arrival_filters(rows, arrival_column, deliveries)
        self._waiting = list(range(deliveries))

    def land(self, count: int | None = None) -> DataFrame:
        """Write the next ``count`` deliveries (by default all remaining) and return a stream over the inbox.

        The stream reads about one delivery per micro-batch.
        """
        delivery_ids = self._waiting[:count]
        del self._waiting[:count]
        spark = self._rows.sparkSession
        file_count = sum(
            run_concurrently(
                spark,
                *(partial(self._write, delivery_id) for delivery_id in delivery_ids),
            )
        )
        reader = spark.readStream.schema(self._rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.option(
            "maxFilesPerTrigger", max(1, math.ceil(file_count / len(delivery_ids)))
        ).parquet(self._inbox)

    def _write(self, delivery_id: int) -> int:
        rows = self._rows
        path = join_path(self._inbox, f"delivery-{delivery_id}")
        rows.filter(self._ranges[delivery_id]).write.parquet(path)
        return len(
            rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
        )


def build_arrival_filters(
    rows: DataFrame, arrival_column: str, num_ranges: int
) -> list[Column]:
    """Build predicates that split ``rows`` into ascending ranges of about equal size. They support pushdown."""
    quantiles = [(index + 1) / num_ranges for index in range(num_ranges)]
    # Collect the bounds as strings to avoid a time zone shift on the round trip through Python.
    bound_strings = (
        rows.agg(
            percentile_approx(arrival_column, quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    value = col(arrival_column)
    bounds = [
        lit(bound).cast(rows.schema[arrival_column].dataType)
        for bound in bound_strings[:-1]
    ]
    if not bounds:
        return [lit(index == 0) for index in range(num_ranges)]
    inner_filters = ((value > low) & (value <= high) for low, high in pairwise(bounds))
    return [value.isNull() | (value <= bounds[0]), *inner_filters, value > bounds[-1]]
