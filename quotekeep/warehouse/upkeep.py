"""Small-file compaction for tables that are appended to.

A merge leaves few files per date partition, but every append adds at least one file to each partition
it writes. A version log fed by a stream soon spends more time opening files than scanning them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from quotekeep.sources.table import Table

SMALL_FILE_BYTES = 4 * 2**20
MAX_SINGLE_FILE_BYTES = 256 * 2**20


def get_partition_file_stats(
    table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return ``row_count``, ``file_count``, ``small_files`` and ``bytes`` per partition. Reads no data columns."""
    files_df = (
        table.read()
        .groupBy(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .count()
    )
    return files_df.groupBy(*table.partition_by).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        count_if(col("file_size") < small_bytes).alias("small_files"),
        F.sum("file_size").alias("bytes"),
    )


def compact_small_files(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> set:
    """Rewrite partitions that have multiple small files, preserving all rows. Return their partition values.

    Not safe to run concurrently with other writes to the table.
    """
    table.recover()
    stats_df = (
        get_partition_file_stats(table, small_bytes)
        .groupBy(table.partition_by[0])
        .agg(F.max("small_files"), F.sum("bytes"))
    )
    fragmented_partitions = {
        value: size
        for value, small_files, size in stats_df.collect()
        if small_files > 1
    }
    single_file_partitions = {
        value
        for value, size in fragmented_partitions.items()
        if size <= MAX_SINGLE_FILE_BYTES
    }
    table.rewrite_partitions(
        fragmented_partitions,
        table.read_partitions(fragmented_partitions),
        single_file_partitions,
    )
    return set(fragmented_partitions)
