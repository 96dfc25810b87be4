"""Pack token ids into fixed-length rows with best-fit decreasing, and write them as binary shards.

A document is split only if it is longer than a row, which minimises truncation during training
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Chunks are hash-partitioned into shards,
and each shard is packed by one task. The number of shards scales with the input to keep shard size bounded.

A packed folder contains the Parquet table ``index``, with one record per packed row, and for each shard:

- ``<shard>.ids.npy``: the matrix of token ids, which a trainer can memory-map;
- ``<shard>.cu_seqlens.npy``: 0 followed by the cumulative segment lengths, concatenated across rows;
- ``<shard>.resets.npy``: one bit per token, set where positions reset to 0; read with ``numpy.unpackbits``.
"""

import io
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from quotekeep.llm.frames import text_or_empty
from quotekeep.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
    to_utf8_bytes,
)
from quotekeep.llm.tokens import BpeEncoder, Vocabulary
from quotekeep.session import register_pickle_by_value
from quotekeep.sources.files import list_files, write_file
from quotekeep.workspace import join_path

register_pickle_by_value(__name__)

INDEX_SCHEMA = (
    "shard int, row int, n_tokens int, doc_ids array<long>, doc_offsets array<long>"
)
ROW_SCHEMA = f"{INDEX_SCHEMA}, input_ids binary, id_bytes int, cu_seqlens array<int>, position_resets array<int>"
# Rows with more duplicates than this in one task are salted to avoid shard skew.
_COPIES_PER_SALT = 8
_CHUNK_COLUMNS = ["doc_id", "salt", "start", "ids"]
_SHARD_ARRAY_NAMES = ("ids", "cu_seqlens", "resets")


def write_packed(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    row_length: int = 2048,
    shard_text_bytes: int = 16 << 20,
    end_token: str = "<|endoftext|>",
) -> DataFrame:
    """Tokenize and pack ``docs`` into ``folder``, a new absolute path or URI, and return the index.

    Each index record lists the document id and starting token offset of every segment in its row. Each
    document ends with ``end_token``, which is also the padding token. Token ids use two bytes if the
    vocabulary fits, otherwise four. A shard holds about ``shard_text_bytes`` of text.

    No tokens are dropped: a long document fills whole rows and its remainder is packed like a short one. Null
    or empty text yields only the end token. Duplicate rows are each packed, null ids stay null in the index,
    and chunks of equal length are ordered by hash. Other columns are ignored, and empty input returns an
    empty index. Files are committed by rename and the index is written last, so task retries are
    idempotent and a folder with an index is complete.
    """
    if row_length < 1:
        raise ValueError("row_length must be positive")
    spark = docs.sparkSession
    if list_files(spark, join_path(folder, "index")):
        raise FileExistsError(f"{folder} is a packed folder already")
    end_id = vocabulary.special_ids[end_token.encode()]
    id_dtype = np.dtype("<u2" if vocabulary.size <= 1 << 16 else "<u4")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text").cast("long") + 1)).first()[0] or 1
    n_shards = math.ceil(text_bytes / shard_text_bytes)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BpeEncoder(vocabulary)
        duplicate_counters = defaultdict(count)
        for batch in batches:
            salts = np.array(
                [
                    next(duplicate_counters[row_hash]) // _COPIES_PER_SALT
                    for row_hash in batch["row_hash"].to_pylist()
                ]
            )
            doc_offset = 0
            for text_batch in iter_text_batches(batch["text"]):
                doc_indices, starts, ids = _chunk_documents(
                    encoder.encode(text_batch), end_id, id_dtype, row_length
                )
                doc_indices += doc_offset
                doc_offset += len(text_batch.lengths)
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(doc_indices),
                        salts[doc_indices],
                        starts,
                        ids,
                    ],
                    names=_CHUNK_COLUMNS,
                )

    def write_shard(key: tuple, chunks: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        arrays, index = _pack_shard(chunks, end_id, id_dtype, row_length)
        for name, array in arrays.items():
            _save_array(_shard_file_path(folder, shard, name), array)
        return index.add_column(0, "shard", pa.array([shard] * len(index), pa.int32()))

    hashed_df = texts.withColumn("row_hash", xxhash64("doc_id", "text"))
    chunks = hashed_df.mapInArrow(
        tokenize, "doc_id long, salt long, start long, ids binary"
    )
    chunk_hash = xxhash64(*_CHUNK_COLUMNS)
    sharded_df = chunks.select(
        "*",
        chunk_hash.alias("draw"),
        pmod(chunk_hash, lit(n_shards)).cast("int").alias("shard"),
    )
    index = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, INDEX_SCHEMA)
    )
    index.hint("rebalance", "shard").write.parquet(join_path(folder, "index"))
    return _read_index(spark, folder)


def read_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a packed folder, combining each index record with its data from the binary shard files.

    ``input_ids`` is the whole row, as little-endian unsigned integers of ``id_bytes`` bytes.
    ``position_resets`` lists where positions reset: at the start of each segment and of the padding.
    """

    def read_shard(key: tuple, index: pa.Table) -> pa.Table:
        ids, cu_seqlens, reset_bits = (
            _load(_shard_file_path(folder, key[0].as_py(), name))
            for name in _SHARD_ARRAY_NAMES
        )
        rows, resets = np.nonzero(np.unpackbits(reset_bits, axis=1))
        columns = {
            "input_ids": _to_binary_array(Ragged.of_matrix(ids)),
            "id_bytes": np.full(len(ids), ids.itemsize, np.int32),
            "cu_seqlens": Ragged(
                cu_seqlens, np.r_[np.flatnonzero(cu_seqlens == 0), len(cu_seqlens)]
            ).to_arrow(),
            "position_resets": Ragged(
                resets.astype(np.int32), lengths_to_offsets(np.bincount(rows))
            ).to_arrow(),
        }
        return pa.table(
            dict(zip(index.column_names, index.sort_by("row").columns)) | columns
        )

    index = _read_index(spark, folder)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    return (
        index.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(read_shard, ROW_SCHEMA)
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each length, in input order, to the fullest bin that fits it. Return the bin id of each."""
    open_bins = _BinCapacityTree(capacity)
    assignments = []
    n_bins = 0
    for length in lengths:
        remaining, bin_id = open_bins.take(length) or (capacity, n_bins)
        n_bins = max(n_bins, bin_id + 1)
        assignments.append(bin_id)
        if remaining > length:
            open_bins.add(remaining - length, bin_id)
    return assignments


class _BinCapacityTree:
    """Segment tree of bins keyed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins = [[] for _ in range(capacity)]

    def add(self, remaining: int, bin_id: int) -> None:
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``length`` and return its remaining capacity and id, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return remaining, bin_id

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _chunk_documents(
    tokens: Ragged, end_id: int, id_dtype: np.dtype, row_length: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Append the end token and split documents to fit a row. Return each chunk's document index, offset and ids."""
    ids = np.insert(tokens.values.astype(id_dtype), tokens.offsets[1:], end_id)
    chunk_counts = tokens.lengths // row_length + 1
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * row_length
    return (
        doc_indices,
        starts,
        _to_binary_array(
            Ragged(
                ids, np.r_[tokens.offsets[doc_indices] + doc_indices + starts, len(ids)]
            )
        ),
    )


def _pack_shard(
    chunks: pa.Table, pad_id: int, id_dtype: np.dtype, row_length: int
) -> tuple[dict, pa.Table]:
    """Pack one shard and return its arrays, keyed by name, and its index records."""
    data, offsets = to_utf8_bytes(chunks["ids"].combine_chunks())
    ids = Ragged(data.view(id_dtype), offsets // id_dtype.itemsize)
    by_length_desc = np.lexsort((chunks["draw"].to_numpy(), -ids.lengths))
    rows = np.array(pack_best_fit(ids.lengths[by_length_desc].tolist(), row_length))
    order = by_length_desc[np.argsort(rows, kind="stable")]
    rows = np.sort(rows)

    row_offsets = lengths_to_offsets(np.bincount(rows))
    token_offsets = lengths_to_offsets(ids.lengths[order])
    n_tokens = np.diff(token_offsets[row_offsets])
    starts = token_offsets[:-1] - token_offsets[row_offsets[rows]]
    ends = token_offsets[1:] - token_offsets[row_offsets[rows]]
    matrix = np.full((len(n_tokens), row_length), pad_id, id_dtype)
    for chunk_idx, row, start, end in zip(order, rows, starts, ends):
        matrix[row, start:end] = ids.row(chunk_idx)
    resets = np.zeros((len(matrix), row_length + 1), bool)
    resets[:, 0] = resets[rows, ends] = True

    arrays = (
        matrix,
        np.insert(ends, row_offsets[:-1], 0).astype("<i4"),
        np.packbits(resets[:, :-1], axis=1),
    )
    index = {
        "row": np.arange(len(matrix), dtype=np.int32),
        "n_tokens": n_tokens.astype(np.int32),
        "doc_ids": Ragged(
            chunks["doc_id"].combine_chunks().take(order), row_offsets
        ).to_arrow(),
        "doc_offsets": Ragged(
            chunks["start"].to_numpy()[order], row_offsets
        ).to_arrow(),
    }
    return dict(zip(_SHARD_ARRAY_NAMES, arrays)), pa.table(index)


def _to_binary_array(sequences: Ragged) -> pa.Array:
    offsets = (sequences.offsets * sequences.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sequences.values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(join_path(folder, "index"))


def _shard_file_path(folder: str, shard: int, name: str) -> str:
    return f"{folder.rstrip('/')}/{shard:06d}.{name}.npy"


def _save_array(uri: str, array: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.save(buffer, array)
    write_file(uri, buffer.getvalue())


def _load(uri: str) -> np.ndarray:
    filesystem, path = FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as stream:
        return np.load(io.BytesIO(stream.readall()))
