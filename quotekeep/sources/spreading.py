"""Increase parallelism for small inputs that are expensive to parse."""

from pyspark.sql import Column, DataFrame


def repartition_if_small(
    df: DataFrame, *partition_columns: Column | str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``scan`` has no more partitions than there are cores.

    Thousands of documents can compress into one Parquet row group, which only one task can read. Such an
    input is small and cheap to shuffle. A large input already has enough partitions and is returned unchanged.
    ``scan`` defaults to ``df`` and should not contain a shuffle, as counting its partitions would trigger it.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, *partition_columns)
        if num_partitions <= num_cores
        else df
    )
