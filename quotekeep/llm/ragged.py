"""Ragged arrays: variable-length sequences stored as one flat NumPy array plus start offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Texts are processed in batches of about this size, regardless of Spark's Arrow batch size.
BATCH_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def extended(self, other: "Ragged") -> "Ragged":
        return Ragged(
            np.r_[self.values, other.values],
            np.r_[self.offsets, other.offsets[1:] + self.offsets[-1]],
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths``, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group items into batches that exceed ``limit`` by at most their last item. Items are never split."""
    boundaries = [
        0,
        *np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1,
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def iter_text_batches(texts: pa.Array) -> Iterator[Ragged]:
    """Yield the UTF-8 bytes of ``texts`` in size-bounded batches of whole texts. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    for batch_slice in batch_by_size(to_utf8_bytes(texts).lengths, BATCH_BYTES):
        yield to_utf8_bytes(texts[batch_slice])


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a view of the bytes of a string array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def hash_words(texts: Ragged) -> Ragged:
    """Return a 64-bit hash of each word in each text. Words are delimited by ASCII whitespace."""
    data, offsets = texts
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)
    return Ragged(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks, so that most words take a single step."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = (
        mixed(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    remaining_bytes = np.repeat(lengths[long_spans], n_tail_blocks) - block_offsets
    tail_blocks = (
        uint64_view[np.repeat(starts[long_spans], n_tail_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mixed(mixed(tail_blocks) + block_offsets.astype(np.uint64)),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return hashes
