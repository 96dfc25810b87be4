"""Compute shingle sets and b-bit MinHash sketches of texts (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, shiftrightunsigned

from quotekeep.llm.ragged import (
    GOLDEN,
    Ragged,
    mixed,
    lengths_to_offsets,
    iter_text_batches,
    hash_words,
)
from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``percent``. With
    the default bands, a pair exactly at the threshold shares no band with probability 5e-6. The similarity
    estimate rejects it with probability below ``risk``. Both false negative rates drop sharply as similarity
    increases.
    """

    shingle_words: int = 5
    percent: int = 75
    hashes: int = 256
    bits: int = 2
    bands: int = 32
    band_hashes: int = 4
    risk: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words"
            )
        if not 0 < self.bands * self.band_hashes <= self.hashes:
            raise ValueError("the bands must fit into the hashes")
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle must hold a word"
            )

    @property
    def signature_words(self) -> int:
        """Number of 64-bit words in a signature."""
        return self.hashes * self.bits // 64

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        words = hash_words(
            Ragged(
                np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
            )
        )
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        shifted_words = (
            np.roll(padded, -shift) for shift in range(1, self.shingle_words)
        )
        shingles = mixed(
            reduce(lambda acc, word: acc * GOLDEN + word, shifted_words, padded)
        )
        offsets = lengths_to_offsets(words.lengths + pad_lengths).tolist()
        spans = [
            (start, max(start, end - self.shingle_words + 1))
            for start, end in zip(offsets, offsets[1:])
        ]
        sets = [_sorted_distinct(shingles[start:end]) for start, end in spans]
        return Ragged(
            np.concatenate(sets),
            lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        )

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles``, ``bands`` (one LSH key per band) and ``signature`` (packed low bits)."""

        @arrow_udf("n_shingles long, bands array<long>, signature array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._sketches(self.shingle_sets(batch))
                    for batch in iter_text_batches(texts)
                ]
            )

        return compute_sketches(text)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity by counting the b-bit fields that differ between two signatures."""
        low_bit_mask = (
            np.uint64(sum(1 << offset for offset in range(0, 64, self.bits)))
            .astype(np.int64)
            .item()
        )
        mismatch_counts = []
        for word in range(self.signature_words):
            diff_bits = left[word].bitwiseXOR(right[word])
            shifted = [
                shiftrightunsigned(diff_bits, offset) for offset in range(self.bits)
            ]
            mismatch_counts.append(
                bit_count(
                    reduce(lambda acc, x: acc.bitwiseOR(x), shifted).bitwiseAND(
                        low_bit_mask
                    )
                )
            )
        return self._corrected(1 - reduce(add, mismatch_counts) / self.hashes)

    def least_estimate(self) -> float:
        """Return the estimate cutoff that rejects a pair at the threshold with probability below ``risk``."""
        p_match = self.percent / 100 + (1 - self.percent / 100) / 2**self.bits
        n_fields = self.hashes
        pmf = (
            math.comb(n_fields, k) * p_match**k * (1 - p_match) ** (n_fields - k)
            for k in range(n_fields + 1)
        )
        min_matches = sum(cdf < self.risk for cdf in accumulate(pmf))
        return self._corrected((min_matches - 0.5) / self.hashes)

    def _corrected(self, match_rate: Column | float) -> Column | float:
        """Correct the fraction of matching fields for random b-bit collisions."""
        return (match_rate - 0.5**self.bits) / (1 - 0.5**self.bits)

    def _sketches(self, sets: Ragged) -> pa.StructArray:
        n_texts = len(sets.lengths)
        non_empty = np.flatnonzero(sets.lengths)
        salts = mixed(
            (np.arange(self.hashes) + 1 + self.seed * self.hashes).astype(np.uint64)
            * GOLDEN
        )
        shingles = sets.values.astype(np.uint32)
        starts = sets.offsets[non_empty]
        min_hashes = np.zeros((self.hashes, n_texts), np.uint64)
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, salts.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
        # A product's low bits depend only on the shingle's low bits, so rehash to make them independent.
        min_hashes = mixed(min_hashes.T + salts)
        bands = (
            min_hashes[:, : self.bands * self.band_hashes]
            .reshape(n_texts, self.bands, -1)
            .sum(axis=2)
        )
        fields = (min_hashes % np.uint64(2**self.bits)).reshape(
            n_texts, -1, 64 // self.bits
        )
        signature = (fields << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        list_arrays = (
            Ragged.of_matrix(matrix.view(np.int64)).to_arrow()
            for matrix in (bands, signature)
        )
        return pa.StructArray.from_arrays(
            [sets.lengths, *list_arrays], ["n_shingles", "bands", "signature"]
        )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
