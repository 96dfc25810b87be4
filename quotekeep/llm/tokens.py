"""Count byte-level BPE tokens using vectorized merges over ragged arrays.

Each task splits a batch of texts into pre-tokens, deduplicates them, and stores the symbols of the uncached
ones in one flat array. In each step, all pre-tokens merge their own lowest-ranked pair simultaneously. The
remaining symbols are the tokens. No merge step loops over texts or tokens, and no shuffle is needed.
"""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from quotekeep.llm.frames import text_or_empty
from quotekeep.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_text_batches,
    to_utf8_bytes,
)
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NO_MERGE = np.iinfo(np.int32).max
# A task clears its pre-token cache when it exceeds this size. This affects speed but never the results.
_MEMO_BYTES = 8 << 20
_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
# Contraction suffixes (after the apostrophe) that form separate pre-tokens.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer. A merge's rank is its index in ``pairs`` and ``merged``."""

    size: int
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        size = max(*ids.values(), *special_ids.values()) + 1
        # In this format, printable bytes map to themselves and the rest map to code points starting at 256.
        alphabet = set(ByteLevel.alphabet())
        substitute_chars = map(chr, range(256, 512))
        byte_chars = [
            chr(byte) if chr(byte) in alphabet else next(substitute_chars)
            for byte in range(256)
        ]
        return cls(
            size,
            np.array([ids[char] for char in byte_chars], np.int32),
            np.array(
                [ids[left] * size + ids[right] for left, right in merges], np.int64
            ),
            np.array([ids[left + right] for left, right in merges], np.int32),
            special_ids,
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, matching the ``tokenizers`` library.

    No special tokens are added, but one that appears in the text counts as a single token. Null and empty
    texts count as 0, and texts are never truncated. Rows are counted independently, so null ids and duplicate
    rows are preserved. Empty input gives empty output, and an existing ``n_tokens`` column is replaced.
    """

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BpeEncoder(vocabulary)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        encoder.count(text_batch)
                        for text_batch in iter_text_batches(texts)
                    ]
                )
            )

    return docs.withColumn("n_tokens", n_tokens(text_or_empty()))


class BpeEncoder:
    """Tokenizes batches of texts within one task, caching the merged pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pairs = pd.Index(vocabulary.pairs)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens)) or b"(?!)"
        )
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_classes = bytes(self._classes_of(np.arange(128))).ljust(256, b"\0")
        self._forget()

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the token count of each text."""
        cache_indices = self._remembered_pieces(texts)
        return np.diff(
            lengths_to_offsets(self._tokens.lengths[cache_indices.values])[
                cache_indices.offsets
            ]
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        cache_indices = self._remembered_pieces(texts)
        tokens = self._tokens.take(cache_indices.values)
        return Ragged(tokens.values, tokens.offsets[cache_indices.offsets])

    def _forget(self) -> None:
        special_ids = self._vocabulary.special_ids
        self._known = pa.array(list(special_ids), pa.large_binary())
        self._tokens = Ragged(
            np.array(list(special_ids.values()), np.int32),
            np.arange(len(special_ids) + 1),
        )

    def _remembered_pieces(self, texts: Ragged) -> Ragged:
        """Return each text's pre-tokens as indices into the ``_tokens`` cache, merging uncached ones first."""
        if self._known.nbytes > _MEMO_BYTES:
            self._forget()
        boundaries = self._cuts(texts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.values)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        cached_count = len(self._known)
        encoded = pc.dictionary_encode(pa.concat_arrays([self._known, pre_tokens]))
        self._known = encoded.dictionary
        self._tokens = self._tokens.extended(
            self._merge(to_utf8_bytes(self._known[cached_count:]))
        )
        return Ragged(
            encoded.indices.to_numpy()[cached_count:],
            np.searchsorted(boundaries, texts.offsets),
        )

    def _merge(self, pre_tokens: Ragged) -> Ragged:
        """Apply BPE merges to all pre-tokens at once. ``active`` indexes the symbols of unfinished pre-tokens."""
        symbols = self._vocabulary.byte_ids[pre_tokens.values]
        output_mask = np.ones(len(symbols), bool)
        active = np.arange(len(symbols))
        lengths = pre_tokens.lengths
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            unfinished = min_ranks != _NO_MERGE
            active_mask = np.repeat(unfinished, lengths)
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(active_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[active[pair_starts]] = self._vocabulary.merged[ranks[pair_starts]]
            output_mask[active[pair_starts + 1]] = active_mask[pair_starts + 1] = False
            stale = np.zeros(len(active), bool)
            stale[pair_starts] = stale[pair_starts - 1] = True
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                unfinished
            ]
            active = active[active_mask]
            ranks = ranks[active_mask]
            stale = np.flatnonzero(stale[active_mask])
            ranks[stale] = self._ranks(
                symbols[active[stale]], symbols[active.take(stale + 1, mode="clip")]
            )
        return Ragged(
            symbols[output_mask], lengths_to_offsets(output_mask)[pre_tokens.offsets]
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(
            left_ids.astype(np.int64) * self._vocabulary.size + right_ids
        )
        return np.where(pair_indices < 0, _NO_MERGE, pair_indices).astype(np.int32)

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return the starting byte offset of each pre-token, followed by the end offset.

        A pre-token is a run of letters, numbers or symbols with at most one leading space, a run of
        whitespace, a contraction or a special token.
        """
        data, offsets = texts
        match_spans = [
            m.span()
            for span in zip(offsets, offsets[1:])
            for m in self._specials.finditer(data.data, *span)
        ]
        special_spans = np.array(match_spans, np.int64).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(data) + 3, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
        padded = np.r_[data, np.zeros(3, np.uint8)]
        classes = self._byte_classes(padded)

        is_boundary = is_hard_boundary.copy()
        is_boundary[1:] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. If it is a space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:]
        )
        is_boundary[last_whitespace + 1] = padded[last_whitespace] != ord(" ")
        for _ in range(2):
            last_whitespace -= padded[last_whitespace] >> 6 == 0b10
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero(is_boundary & (padded == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for step, letter in enumerate(suffix, 1):
                starts = starts[
                    (padded[starts + step] == letter) & ~is_hard_boundary[starts + step]
                ]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_boundary[: len(data) + 1])

    def _byte_classes(self, padded: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = np.frombuffer(
            bytearray(padded).translate(self._ascii_classes), np.uint8
        )
        lead_offsets = np.flatnonzero(padded >= 0xC0)
        widths = 2 + (padded[lead_offsets] >= 0xE0) + (padded[lead_offsets] >= 0xF0)
        code_points = padded[lead_offsets] & (0x7F >> widths)
        for step in (1, 2, 3):
            code_points = np.where(
                step < widths,
                code_points << 6 | padded[lead_offsets + step] & 0x3F,
                code_points,
            )
        classes[concat_ranges(lead_offsets, widths)] = np.repeat(
            self._classes_of(code_points), widths
        )
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, caching the results.

        Each is probed with the ``tokenizers`` pre-tokenizer so that classes match that library's Unicode version.
        """
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(code_points[self._classes[code_points] == _UNSEEN]):
            same_class = [
                len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
                for probe in "a1!"
            ]
            self._classes[code_point] = (
                (_LETTER, _NUMBER, _SYMBOL)[same_class.index(True)]
                if any(same_class)
                else _SPACE
            )
        return self._classes[code_points]


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other occurrence of a self-overlapping pair, as in ``aaa``, starting from the left."""
    overlaps_previous = np.diff(pair_starts, prepend=-2) == 1
    return pair_starts[
        (
            pair_starts
            - np.maximum.accumulate(np.where(overlaps_previous, 0, pair_starts))
        )
        % 2
        == 0
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    ) and not any(unsupported_options)
