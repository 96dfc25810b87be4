"""Spark session setup and execution helpers."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotekeep.schema import MARKET_TIME_ZONE

# These settings do not affect job results, except that sums overflow silently when ANSI mode is off.
DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coalesce partitions by size rather than core count to avoid writing small files on large clusters.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    # Every micro-batch runs the same plans. These two settings let it reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
# Small local runs are dominated by opening and listing files, so write with all cores and list
# a few years of date partitions on the driver instead of launching one task per partition.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


def build_session(
    app_name: str = "quotekeep",
    master: str | None = None,
    time_zone: str = MARKET_TIME_ZONE,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ANSI overflow errors and adaptive skew handling enabled."""
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return (
        builder.config("spark.sql.session.timeZone", time_zone)
        .config(map=settings or {})
        .getOrCreate()
    )


def create_local_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
