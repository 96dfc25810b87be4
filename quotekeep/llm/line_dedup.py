"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines within edit distance k become equal after deleting at most k symbols from each. Each line emits the
hashes of all its deletion variants, lines are joined on variant hash, and the edit distance of each candidate
pair is verified.

Three optimizations reduce the cost without losing any matches:

- Exact duplicates are first reduced to their earliest occurrence.
- k edits leave at least one of a line's k + 1 segments intact. A line that shares no segment with another
  line cannot have a match, so it emits no variants.
- Lines that produce a variant by deleting the same positions are interchangeable as candidates, so only the
  earliest is joined. A million lines generated from one template cost a million rows, not a million squared.
"""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from quotekeep.functions.binding import let
from quotekeep.llm.frames import (
    document_key,
    matching,
    filter_duplicate_keys,
    join_document_lookup,
)
from quotekeep.llm.ragged import (
    GOLDEN,
    Ragged,
    mixed,
    lengths_to_offsets,
    concat_ranges,
    batch_by_size,
    iter_text_batches,
    hash_words,
)
from quotekeep.session import register_pickle_by_value
from quotekeep.workspace import stored

register_pickle_by_value(__name__)

_VARIANT_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class EditDistanceConfig:
    """Edit distance settings for matching lines.

    Lines with at least ``min_length`` symbols match if they are within ``bound`` insertions, deletions and
    substitutions. Shorter lines must match exactly. Depending on ``unit``, a symbol is either a word delimited
    by ASCII whitespace or a character.
    """

    bound: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 8

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.bound < self.min_length
        ):
            raise ValueError(
                "edits count words or characters, and must be fewer than min_length"
            )

    def symbols(self, lines: Ragged) -> Ragged:
        """Tokenize each line and return one hash per symbol."""
        if self.unit == "word":
            return hash_words(lines)
        code_points = np.frombuffer(
            lines.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return Ragged(
            mixed(code_points + GOLDEN),
            lengths_to_offsets(lines.values >> 6 != 0b10)[lines.offsets],
        )

    def match(self, left: str, right: str) -> bool:
        """Return whether the edit distance between two lines is at most ``bound``."""
        if self.unit == "word":
            return _is_within_edit_distance(
                left.encode().split(), right.encode().split(), self.bound
            )
        return _is_within_edit_distance(left, right, self.bound)


def dedup_lines(
    docs: DataFrame, config: EditDistanceConfig = EditDistanceConfig()
) -> DataFrame:
    """Remove lines of ``text`` that match an earlier line, and list their zero-based indices in ``removed_lines``.

    Text is split on line feeds. Lines are ordered by document id and then by line number, and an earlier line
    counts as a match even if it is itself removed. Blank lines are always kept, and long lines are compared
    without truncation. Null texts stay null, and a text becomes empty if all its lines are removed.

    No rows are dropped. Null ids sort last, texts with the same id are ordered by hash, and rows with the same
    id and text count as one document. Empty input gives empty output, and an existing ``removed_lines`` column
    is overwritten.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    lines = keyed_docs.select(
        "key", posexplode_outer(_split_lines()).alias("number", "line")
    )
    position = struct("key", "number").alias("place")
    digest = unhex(md5("line")).alias("digest")
    lines = lines.filter(col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        position, "line"
    )
    occurrences = stored(
        lines.select(
            "place", digest, _segment_keys(col("line"), config).alias("segments")
        )
    )
    agg_exprs = (
        F.min("place").alias("first"),
        count("*").alias("copies"),
        first("segments").alias("segments"),
    )
    distinct_lines = stored(occurrences.groupBy("digest").agg(*agg_exprs))

    repeated_lines = matching(
        occurrences,
        distinct_lines.filter(col("copies") > 1).select("digest", "first"),
        "digest",
        32,
    )
    exact_duplicates = repeated_lines.filter(col("place") > col("first")).select(
        "place.*"
    )
    duplicates = exact_duplicates.union(
        _find_near_duplicate_lines(_find_candidate_lines(lines, distinct_lines), config)
    )
    removals = stored(
        duplicates.groupBy("key").agg(
            sort_array(collect_set("number")).alias("numbers")
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), removal["numbers"]
            )
            return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

        return {
            "text": when(removal.isNull(), col("text")).otherwise(
                let(_split_lines(), join_remaining_lines)
            ),
            "removed_lines": coalesce(removal["numbers"], array().cast("array<int>")),
        }

    return join_document_lookup(
        docs,
        document_key(),
        removals,
        build_output_columns,
        extra_bytes=4 * size("numbers"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _find_candidate_lines(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return ``key, number, line, rank`` for distinct lines that share a segment. ``rank`` follows corpus order."""
    segments = distinct_lines.select(
        col("first").alias("place"),
        explode(array_distinct("segments")).alias("segment"),
    )
    positions = (
        filter_duplicate_keys(segments, "segment")
        .select("place")
        .distinct()
        .orderBy("place")
    )
    ranked = stored(positions.withColumn("rank", monotonically_increasing_id()))
    return stored(
        matching(lines, ranked, "place", 32)
        .select("place.*", "line", "rank")
        .dropDuplicates(["rank"])
    )


def _find_near_duplicate_lines(
    candidates: DataFrame, config: EditDistanceConfig
) -> DataFrame:
    """Return ``key, number`` for candidate lines that match an earlier candidate."""

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch["rank"].to_numpy()
            for text_batch in iter_text_batches(batch["line"]):
                for line_ids, hashes, gap_hashes in _generate_deletion_variants(
                    config.symbols(text_batch), config.bound
                ):
                    yield pa.record_batch(
                        {
                            "rank": ranks[line_ids],
                            "variant": hashes.view("i8"),
                            "gaps": gap_hashes.view("i8"),
                        }
                    )
                ranks = ranks[len(text_batch.lengths) :]

    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(config.match, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    variants = candidates.select("rank", "line").mapInArrow(
        generate_variants, "rank long, variant long, gaps long"
    )
    shared_variants = stored(filter_duplicate_keys(variants, "variant"))
    earliest = shared_variants.groupBy("variant", "gaps").agg(
        F.min("rank").alias("earlier")
    )
    pairs = (
        shared_variants.join(earliest, "variant")
        .filter("earlier < rank")
        .select("rank", "earlier")
        .distinct()
    )
    earlier_lines = candidates.select(
        col("rank").alias("earlier"), col("line").alias("partner")
    )
    pairs = pairs.join(candidates, "rank").join(earlier_lines, "earlier")
    return pairs.filter(is_match("line", "partner")).select("key", "number")


def _segment_keys(line: Column, config: EditDistanceConfig) -> Column:
    @arrow_udf("array<long>")
    def segment_keys(lines: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _hash_segments(config.symbols(batch), config).to_arrow()
                for batch in iter_text_batches(lines)
            ]
        )

    return segment_keys(line)


class _SpanHasher:
    """Compute the polynomial hash of any span of a symbol array in constant time."""

    def __init__(self, symbols: np.ndarray):
        factors = np.full(len(symbols), GOLDEN)
        self._sums = np.r_[np.uint64(0), np.cumsum(symbols * np.cumprod(factors))]
        self._inverses = np.cumprod(
            np.full(len(symbols) + 1, pow(int(GOLDEN), -1, 1 << 64), np.uint64)
        )

    def hashes(
        self, starts: np.ndarray, ends: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return each span's contribution to the hash of a sequence that starts at the given ``origins`` offset."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[origins]


def _hash_segments(symbols: Ragged, config: EditDistanceConfig) -> Ragged:
    """Return blocking keys for each line such that any two matching lines share at least one.

    The segment width is derived from the shorter line's length, rounded down to three significant bits. The
    first and last segments are anchored to the ends of the line. Interior segments may shift by up to ``bound``.
    """
    hasher = _SpanHasher(symbols.values)
    bound = config.bound
    line_ids = []
    keys = []
    prev_rounded = np.full(len(symbols.lengths), -1)
    for shorter_lengths in symbols.lengths - np.arange(bound + 1)[:, None]:
        dropped_bits = np.maximum(np.frexp(shorter_lengths)[1] - 3, 0)
        rounded = shorter_lengths >> dropped_bits << dropped_bits
        eligible = np.flatnonzero(
            (shorter_lengths >= config.min_length) & (rounded != prev_rounded)
        )
        prev_rounded, width = rounded, rounded[eligible] // (bound + 1)
        first_start, last_start = (
            symbols.offsets[eligible],
            symbols.offsets[eligible + 1] - width,
        )
        interior = [
            (segment, first_start + segment * width + shift)
            for segment in range(1, bound)
            for shift in range(-bound, bound + 1)
        ]
        for segment, starts in [(0, first_start), *interior, (bound, last_start)]:
            starts = np.clip(starts, first_start, last_start)
            salt = (rounded[eligible] * (bound + 1) + segment).astype(np.uint64)
            line_ids.append(eligible)
            keys.append(hasher.hashes(starts, starts + width, starts) + mixed(salt))
    line_ids = np.concatenate(line_ids)
    keys = np.concatenate(keys).view(np.int64)
    return Ragged(
        keys[np.argsort(line_ids, kind="stable")],
        lengths_to_offsets(np.bincount(line_ids, minlength=len(prev_rounded))),
    )


def _generate_deletion_variants(
    symbols: Ragged, bound: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield size-bounded batches of line indices, variant hashes and gap hashes (hashes of the deleted positions)."""
    hasher = _SpanHasher(symbols.values)
    starts = symbols.offsets[:-1]
    ends = symbols.offsets[1:]

    def expand(
        line_ids: np.ndarray,
        suffix_starts: np.ndarray,
        prefix_hashes: np.ndarray,
        gap_hashes: np.ndarray,
        n_deleted: int,
    ) -> Iterator:
        """``prefix_hashes`` cover the symbols kept before the last deletion; each line resumes at ``suffix_starts``."""
        yield _merge_duplicate_variants(
            line_ids,
            prefix_hashes
            + hasher.hashes(
                suffix_starts, ends[line_ids], starts[line_ids] + n_deleted
            ),
            gap_hashes,
        )
        if n_deleted < bound:
            for batch in batch_by_size(
                ends[line_ids] - suffix_starts, _VARIANT_BATCH_SIZE
            ):
                counts = ends[line_ids[batch]] - suffix_starts[batch]
                line_id, suffix_start, prefix_hash, gap_hash = (
                    np.repeat(values[batch], counts)
                    for values in (line_ids, suffix_starts, prefix_hashes, gap_hashes)
                )
                delete_pos = concat_ranges(suffix_starts[batch], counts)
                prefix_hash += hasher.hashes(
                    suffix_start, delete_pos, starts[line_id] + n_deleted
                )
                gap_hash = mixed(
                    gap_hash + (delete_pos + 1 - starts[line_id]).astype(np.uint64)
                )
                yield from expand(
                    line_id, delete_pos + 1, prefix_hash, gap_hash, n_deleted + 1
                )

    zeros = np.zeros(len(starts), np.uint64)
    return expand(np.arange(len(starts)), starts, zeros, zeros, 0)


def _merge_duplicate_variants(
    line_ids: np.ndarray, hashes: np.ndarray, gap_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each line's variants and sum their gap hashes. Repeated symbols yield the same variant many times."""
    _, first_indices, group_ids = np.unique(
        hashes + mixed(line_ids.astype(np.uint64)),
        return_index=True,
        return_inverse=True,
    )
    gap_sums = np.zeros(len(first_indices), np.uint64)
    np.add.at(gap_sums, group_ids, gap_hashes)
    return line_ids[first_indices], hashes[first_indices], gap_sums


def _is_within_edit_distance(left: Sequence, right: Sequence, bound: int) -> bool:
    if abs(len(left) - len(right)) > bound:
        return False
    prefix_len = len(os.path.commonprefix([left, right]))
    if prefix_len == min(len(left), len(right)):
        return True
    edit_steps = (1, 1), (1, 0), (0, 1)
    return bound > 0 and any(
        _is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], bound - 1
        )
        for i, j in edit_steps
    )
