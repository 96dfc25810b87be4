"""Distributed file listing and reading, for directories with very many small files.

Spark's file sources collect the whole listing on the driver and start one task per 32 files, however small
they are. Here the listing is a table in the shared directory, and each task reads thousands of files.
"""

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched, takewhile
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, isnotnull, isnull
from pyspark.sql.pandas.types import from_arrow_schema

from quotekeep.session import create_local_df, register_pickle_by_value
from quotekeep.workspace import checkpoint_df, stored

register_pickle_by_value(__name__)

_TASK_BYTES = 64 << 20
_OPENING_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_BATCH_ENTRIES = 10_000
_LISTING_TASKS_PER_CORE = 4

_WILDCARD = re.compile(r"[*?\[\]{}\\]")
# File names that Spark excludes from a listing, and characters that it escapes in a file URI.
_HIDDEN = re.compile(r"(?s)(?!_metadata|_common_metadata)(\..*|_[^=]*|.*\._COPYING_)")
_ESCAPED = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')
# An entry is either a file, or a directory still to be listed with the patterns its next levels must match.
_ENTRY = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
        "folder": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


def find_files(spark: SparkSession, path: str) -> DataFrame | None:
    """Recursively list the non-hidden files under a path or glob as ``file_path, size, modified_ms``.

    The listing is materialized once, and the directories of each level are distributed across tasks.
    Returns ``None`` if PyArrow cannot reach the filesystem.
    """
    origin, search_roots = _starting_points(spark, path)
    if origin != "file:":
        probe_rdd = spark.sparkContext.parallelize(
            [folder for folder, _ in search_roots], 1
        )
        if not probe_rdd.map(lambda folder: _is_reachable(origin, folder)).min():
            return None

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _ArrowStore(origin)
        entries = (
            entry
            for batch in batches
            for row in batch.to_pylist()
            for entry in store.entries(**row)
        )
        for chunk in batched(entries, _BATCH_ENTRIES):
            yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY)

    max_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    folders_df = create_local_df(
        spark, search_roots, "folder string, patterns array<string>"
    )
    file_dfs = []
    while True:
        entries_df = stored(
            folders_df.mapInArrow(list_folders, from_arrow_schema(_ENTRY))
        )
        file_dfs.append(entries_df.where(isnull("folder")).drop("folder", "patterns"))
        folders_df = entries_df.where(isnotnull("folder")).select("folder", "patterns")
        if not (folder_count := folders_df.count()):
            break
        folders_df = folders_df.repartition(min(folder_count, max_tasks))
    files_df = reduce(DataFrame.union, file_dfs)
    # Deduplicate, because the alternatives of a glob may overlap.
    return files_df.dropDuplicates(["file_path"]) if len(search_roots) > 1 else files_df


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a binary ``content`` column to a ``find_files`` listing. Files filtered out later are not opened."""
    file_count, total_bytes = files_df.agg(count("*"), F.sum("size")).first()
    tasks_by_size = math.ceil(
        ((total_bytes or 0) + file_count * _OPENING_BYTES) / _TASK_BYTES
    )
    num_tasks = min(
        file_count,
        max(tasks_by_size, files_df.sparkSession.sparkContext.defaultParallelism),
    )
    # Checkpoint so that consumers don't scan and shuffle the listing again, even just to count its partitions.
    partitioned_df = checkpoint_df(files_df.repartition(num_tasks or 1))
    return partitioned_df.withColumn(
        "content", arrow_udf(_read_content_batches, "binary")("file_path")
    )


class _ArrowStore:
    """PyArrow filesystem wrapper for URIs that start with ``origin``: a scheme and an optional host or bucket."""

    def __init__(self, origin: str):
        self.origin = origin
        self.system, root = FileSystem.from_uri(f"{origin}/")
        self.root = root.rstrip("/")

    def kind(self, path: str) -> FileType:
        return self.system.get_file_info(self.root + path).type

    def entries(self, folder: str, patterns: list[str]) -> Iterator[dict]:
        """Yield the entries of ``folder`` that match the first pattern, or the file itself if the path is a file."""
        if self.kind(folder) == FileType.Directory:
            file_infos = self.system.get_file_info(FileSelector(self.root + folder))
        else:
            file_infos = (
                [] if patterns else [self.system.get_file_info(self.root + folder)]
            )
        for entry in file_infos:
            if patterns and not re.fullmatch(patterns[0], entry.base_name, re.DOTALL):
                continue
            path = entry.path.removeprefix(self.root)
            is_visible = not _HIDDEN.fullmatch(entry.base_name)
            if entry.type == FileType.Directory and (patterns or is_visible):
                yield {"folder": path, "patterns": patterns[1:]}
            elif entry.is_file and is_visible and not patterns[1:]:
                uri = self.origin + _ESCAPED.sub(lambda match: quote(match[0]), path)
                yield {
                    "file_path": uri,
                    "size": entry.size,
                    "modified_ms": entry.mtime_ns and entry.mtime_ns // 10**6,
                }

    def read(self, uri: str) -> bytes:
        path = self.root + unquote(uri.removeprefix(self.origin))
        with self.system.open_input_file(path) as file:
            return file.read()


def _starting_points(
    spark: SparkSession, path: str
) -> tuple[str, list[tuple[str, list[str]]]]:
    """Return the origin of ``path`` and, per glob alternative, its literal prefix and a regex per remaining level."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs_path = hadoop.Path(path)
    uri = (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        .makeQualified(fs_path)
        .toUri()
    )
    search_roots = []
    for alternative in hadoop.GlobExpander.expand(uri.getPath()):
        segments = [segment for segment in alternative.split("/") if segment]
        prefix = list(
            takewhile(lambda segment: not _WILDCARD.search(segment), segments)
        )
        patterns = [
            hadoop.GlobPattern.compile(segment).pattern()
            for segment in segments[len(prefix) :]
        ]
        search_roots.append(("/" + "/".join(prefix), patterns))
    host = uri.getAuthority()
    return (
        f"{uri.getScheme()}://{host}" if host else f"{uri.getScheme()}:"
    ), search_roots


def _is_reachable(origin: str, path: str) -> bool:
    try:
        return _ArrowStore(origin).kind(path) != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _read_content_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Read files from a single filesystem and yield their contents, batched by byte size rather than file count."""
    store, buffer, buffered_bytes = None, [], 0
    for uri in (uri for batch in batches for uri in batch.to_pylist()):
        store = store or _ArrowStore(re.match(r"[^:]+:(//[^/]+)?", uri)[0])
        content = store.read(uri)
        if buffer and buffered_bytes + len(content) > _BATCH_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
        buffer.append(content)
        buffered_bytes += len(content)
    if buffer:
        yield pa.array(buffer, pa.binary())
