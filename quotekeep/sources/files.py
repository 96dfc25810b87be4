"""Whole-file storage operations: write files, list them, and read them as one row per file."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, when

from quotekeep.session import create_local_df, register_pickle_by_value
from quotekeep.sources.stores import find_files, with_content

register_pickle_by_value(__name__)


def write_file(uri: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, so readers never see a partial file and retries are idempotent."""
    filesystem, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` unchanged to ``<folder>/<name>`` on the executors. A null body gives an empty file."""
    prefix = folder.rstrip("/")

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["name"], batch["body"]):
                write_file(f"{prefix}/{name.as_py()}", body.as_py() or b"")
            yield batch.select(["name"])

    binary_files_df = files_df.select("name", col("body").cast("binary"))
    binary_files_df.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The files at or below a path or pattern, spelt as ``_metadata.file_path`` spells them. Hidden ones are not."""
    try:
        file_uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [uri.replace(":///", ":/", 1) for uri in file_uris]


def list_file_paths_df(
    spark: SparkSession, path: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Like ``list_files``, but return a ``file_path`` column that scales to any number of files.

    Unlike a scan, it includes zero-byte files. Pass an existing ``find_files`` result as ``listing_df`` to avoid relisting.
    """
    if listing_df is None:
        listing_df = find_files(spark, path)
    return (
        _list_with_spark(spark, path)
        if listing_df is None
        else listing_df.select("file_path")
    )


def read_whole_files(
    spark: SparkSession, path: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Recursively read ``path`` as ``file_path, body, modified_at`` rows. Zero-byte files have a null ``modified_at``.

    Pass ``listing_df`` to avoid relisting, as in ``list_file_paths_df``.
    """
    if listing_df is None:
        listing_df = find_files(spark, path)
        # If no files are found, fall back to Spark's reader, which distinguishes an empty folder from a missing path.
        if listing_df is None or listing_df.isEmpty():
            return _read_with_spark(spark, path)
    modified_at = when(col("size") > 0, timestamp_millis("modified_ms")).alias(
        "modified_at"
    )
    return with_content(listing_df).select(
        "file_path", col("content").cast("string").alias("body"), modified_at
    )


def _list_with_spark(spark: SparkSession, path: str) -> DataFrame:
    return create_local_df(
        spark, [(uri,) for uri in list_files(spark, path)], "file_path string"
    )


def _read_with_spark(spark: SparkSession, path: str) -> DataFrame:
    scan_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    body = col("content").cast("string").alias("body")
    modified_at = col("modificationTime").alias("modified_at")
    non_empty_df = scan_df.select("_metadata.file_path", body, modified_at)
    empty_files_df = _list_with_spark(spark, path).join(
        non_empty_df.select("file_path").hint("shuffle_hash"), "file_path", "anti"
    )
    return non_empty_df.unionByName(
        empty_files_df.withColumn("body", lit("")), allowMissingColumns=True
    )
