"""A size-bounded Bloom filter, built and probed using only DataFrame functions.

This is a split block Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each key
hashes to one block of eight 64-bit words and sets one bit per word. Each block is a row, so building the filter is
an aggregation and probing it is a broadcast join.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from quotekeep.functions.conditions import all_of
from quotekeep.workspace import stored

_WORDS = 8
# This many keys per block gives a false positive rate of about 1%.
_BLOCK_KEYS = 50
# Caps the broadcast size: this many blocks take 24 MB in a hash table.
MOST_BLOCKS = 1 << 18
# At this key count the largest filter still rejects two thirds of absent keys. Beyond it, filtering barely helps.
USEFUL_KEYS = 128 * MOST_BLOCKS


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, key: str, expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose ``key`` may be in ``build_df`` and those whose key is not.

    Every row appears unchanged in exactly one output, including null keys and duplicates. ``expected_keys`` only
    sizes the filter: an underestimate increases false positives but never causes false negatives.
    """
    if (
        rows.schema[key].dataType.simpleString()
        != build_df.schema[key].dataType.simpleString()
    ):
        raise TypeError(
            f"{key} must have one type on both sides, or equal values would hash differently"
        )
    n_blocks = min(max(math.ceil(expected_keys / _BLOCK_KEYS), 1), MOST_BLOCKS)
    digest_col, block_col, words_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("digest", "block", "words")
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn(digest_col, xxhash64(key)).withColumn(
            block_col, pmod(xxhash64(digest_col), lit(n_blocks))
        )

    masks = [_bit_mask(col(digest_col), word_index) for word_index in range(_WORDS)]
    blocks_df = stored(
        add_hash_columns(build_df)
        .groupBy(block_col)
        .agg(array(*map(bit_or, masks)).alias(words_col))
    )
    probed_df = add_hash_columns(rows).join(broadcast(blocks_df), block_col, "left")
    might_contain = all_of(
        col(words_col)[word_index].bitwiseAND(mask) != 0
        for word_index, mask in enumerate(masks)
    ).eqNullSafe(True)
    return probed_df.filter(might_contain).drop(
        digest_col, block_col, words_col
    ), probed_df.filter(~might_contain).drop(digest_col, block_col, words_col)


def _bit_mask(digest: Column, word_index: int) -> Column:
    """Return the single-bit mask that a key sets in one word. Each word uses a different six bits of the digest."""
    bit_position = shiftrightunsigned(digest, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
