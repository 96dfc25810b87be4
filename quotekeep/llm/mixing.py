"""Mix sources to target weights and partition the result into shuffled shards, using only DataFrame functions.

1. Each source gets a target word count. Its documents are hashed to a position between 0 and 1 (the ``place``
   column) and sampled in that order, epoch by epoch, until the target is reached.
2. That stream is split into blocks by equal-width position ranges, giving each source an exact block quota.
3. The quotas are split along a binary tree over the shards. At each node the left half gets its exact number
   of blocks, whose sources follow the multivariate hypergeometric distribution, as after a global shuffle.
4. Each shard draws its quotas from the sources' permuted blocks without replacement and is shuffled locally.

All randomness comes from seeded hashes, so reruns and task retries are deterministic on any cluster. No source
is globally sorted. The plan stores one row per source and four bytes per block, but nothing per document: each
document's shards are computed during the scan, and its text is shuffled once. A plan too large to broadcast
falls back to a shuffle join, with the same result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from quotekeep.functions.binding import let
from quotekeep.llm.frames import broadcast_if_small, document_key, text_or_empty
from quotekeep.workspace import stored

# In Java regexes, whitespace is the space character plus the range from tab to carriage return.
WORD = r"\S+"
# Number of consecutive blocks whose shard assignments, across all epochs, are stored in one plan row.
PAGE_BLOCKS = 128


@dataclass(frozen=True)
class MixConfig:
    """Source weights, sampling limits and shard sizes for a data mix.

    ``weights`` maps source names to weights, and unlisted sources get zero. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. A budget of ``total`` times the corpus word count
    is split among the sources by weight. Each source is capped at ``max_epochs`` times its own word count, and
    any excess is redistributed to the others.

    A block holds ``block_words`` words on average, and a shard at most ``shard_blocks`` blocks. The plan can be
    broadcast up to about seven million blocks, so use larger blocks for a very large corpus.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 8192
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.total, self.max_epochs, *weights) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("blocks and shards must hold something")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id, source, size, source_size, target, taken, shards``.

    Sizes are in words, and ``shards`` has one entry for each time the document is sampled. Documents are never
    split or truncated, so a source misses its target by at most half a document.

    Null and empty texts have size 0, and a source with no words is not sampled. A null source is treated like
    any other, and null ids are kept. Rows with the same id, source and text are sampled together, and each is
    reported. Other columns are ignored, and empty input gives empty output.
    """
    sizes = _sizes(docs, config.seed)
    rows = (
        _Plan.of(sizes, config)
        .with_shards(sizes)
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
    )
    sampled_words = col("size") * F.size("shards")
    return rows.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "shards",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` samples it.

    Each output partition is one shard in shuffled order, so writing the result produces one file per shard.
    """
    plan = _Plan.of(_sizes(docs, config.seed), config)
    rows = plan.with_shards(
        docs.select(struct("*").alias("row"), _origin(), _shuffle_position(config.seed))
    )
    sampled = rows.select(
        "row", "place", posexplode_outer("shards").alias("epoch", "shard")
    ).dropna(subset="shard")
    sort_key = xxhash64("place", "epoch")
    return (
        sampled.repartitionById(plan.n_shards, "shard")
        .sortWithinPartitions(sort_key)
        .select("row.*")
    )


def split_quotas(
    quotas: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Split each source's ``quota`` of the ``n_blocks`` total across equal-sized shards.

    Returns ``origin, shard, first, quota``, where a shard gets ``quota`` of the source's draws starting at index
    ``first``. Within a tree node, blocks are ordered by source and each row holds one source's range. Splitting
    a row only requires the number of blocks assigned to the left child before each endpoint. All rows of the
    node compute these counts consistently, so the split needs no shuffle.
    """
    stop = F.sum("quota").over(Window.orderBy("origin"))
    zero = lit(0).cast("long")
    total_shards = lit(n_shards).cast("long")
    nodes = quotas.select(
        "origin",
        _make_split_node(zero, total_shards, zero, stop - col("quota"), stop).alias(
            "node"
        ),
    )
    low, high, first, start, stop = (
        col("node")[name] for name in ("low", "high", "first", "start", "stop")
    )
    mid = shiftright(low + high, 1)

    def block_offset(shard: Column) -> Column:
        return shard * (n_blocks // n_shards) + least(shard, lit(n_blocks % n_shards))

    node_blocks = block_offset(high) - block_offset(low)
    left_blocks = block_offset(mid) - block_offset(low)
    key = xxhash64(lit(seed), low, high)
    left_counts = transform(
        array(start, stop),
        lambda endpoint: _count_sampled_before(endpoint, node_blocks, left_blocks, key),
    )
    left_start = col("gone_left")[0]
    left_stop = col("gone_left")[1]
    left = _make_split_node(low, mid, first, left_start, left_stop)
    right = _make_split_node(
        mid, high, first + left_stop - left_start, start - left_start, stop - left_stop
    )
    for level in range((n_shards - 1).bit_length()):
        # The row count doubles at each level, so repartition periodically to spread the work.
        nodes = nodes.repartition(1 << level // 2, "node") if level % 6 == 5 else nodes
        nodes = nodes.withColumn("gone_left", left_counts).select(
            "origin", explode(array(left, right)).alias("node")
        )
        nodes = nodes.filter(stop > start)
    return nodes.select(
        "origin",
        low.cast("int").alias("shard"),
        first.alias("first"),
        (stop - start).alias("quota"),
    )


@dataclass(frozen=True)
class _Plan:
    """Lookup tables for assigning rows to shards: per-source sampling cutoffs and the block-to-shard mapping."""

    sources: DataFrame
    pages: DataFrame
    n_shards: int

    @classmethod
    def of(cls, sizes: DataFrame, config: MixConfig) -> "_Plan":
        epoch_blocks = ceil(col("source_size") / config.block_words)
        quota = col("epochs") * epoch_blocks + zeroifnull(
            floor(col("cut") * epoch_blocks) + 1
        )
        quotas = stored(
            _compute_source_cutoffs(sizes, config).withColumns(
                {"epoch_blocks": epoch_blocks, "quota": quota}
            )
        )
        sources = _broadcast_source_stats(quotas)
        n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0
        n_shards = max(1, math.ceil(n_blocks / config.shard_blocks))

        shard_quotas = split_quotas(
            quotas.filter("quota > 0"), n_blocks, n_shards, config.seed
        )
        draws = shard_quotas.selectExpr(
            "origin", "shard", "explode(sequence(first, first + quota - 1)) AS draw"
        )
        block = _permute_index(
            col("draw"), col("quota"), xxhash64(lit(config.seed), "origin")
        )
        blocks = draws.join(sources, "origin").withColumn("block", block)
        page = floor(col("block") % col("epoch_blocks") / PAGE_BLOCKS).alias("page")
        sorted_blocks = sort_array(collect_list(struct("block", "shard")))
        pages = stored(
            blocks.groupBy("origin", page).agg(
                sorted_blocks["shard"].alias("page_shards")
            )
        )
        return cls(
            sources, _broadcast_source_stats(pages, 4 * F.size("page_shards")), n_shards
        )

    def with_shards(self, rows: DataFrame) -> DataFrame:
        """Add source statistics and ``shards`` (one entry per sampled copy) to rows with ``origin, place``."""
        position, cutoff, adjusted_position, is_addition = (
            col(name) for name in ("place", "cut", "moved", "adds")
        )
        in_partial_epoch = (
            when(position == adjusted_position, is_addition)
            .when(position == cutoff, ~is_addition)
            .otherwise(position < cutoff)
        )
        n_copies = col("epochs") + in_partial_epoch.eqNullSafe(True).cast("int")
        block = floor(
            when(position == adjusted_position, cutoff).otherwise(position)
            * col("epoch_blocks")
        )
        paged_rows = rows.join(self.sources, "origin").withColumn(
            "page", floor(block / PAGE_BLOCKS)
        )
        page_width = least(
            lit(PAGE_BLOCKS), col("epoch_blocks") - col("page") * PAGE_BLOCKS
        )
        slots = array_repeat(block % PAGE_BLOCKS, n_copies)
        shards = transform(
            slots, lambda slot, epoch: col("page_shards")[epoch * page_width + slot]
        )
        return paged_rows.join(self.pages, ["origin", "page"], "left").withColumn(
            "shards", shards
        )


def _origin() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _shuffle_position(seed: int) -> Column:
    return _hash_to_uniform(lit(seed), document_key()).alias("place")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per distinct document with its word count ``size``, row count ``repeats`` and total ``words``."""
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    sizes = docs.select("doc_id", _origin(), _shuffle_position(seed), size)
    sizes = stored(sizes.groupBy(*sizes.columns).agg(F.count("*").alias("repeats")))
    return sizes.withColumn("words", col("size") * col("repeats"))


def _broadcast_source_stats(
    stats: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    return broadcast_if_small(
        stats, zeroifnull(octet_length("origin.source")) + extra_bytes
    )


def _compute_source_cutoffs(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the position ``cut`` that ends its partial epoch.

    ``cut`` is the position of the document that reaches the target, or null if there is no partial epoch. The
    search first picks one of about sqrt(row count) position slices and then scans that slice. ``moved`` is the
    position of the document whose addition or removal best closes the remaining gap to the target. To maximize
    the number of candidates, a document is added (``adds``) if the partial epoch is less than half complete, and
    removed otherwise.
    """
    sliced = sizes.withColumn(
        "slice", floor(col("place") * (math.isqrt(sizes.count()) + 1))
    )
    slice_totals = stored(
        sliced.groupBy("origin", "slice").agg(F.sum("words").alias("words"))
    )
    targets = _allocate_source_targets(
        slice_totals.groupBy("origin").agg(F.sum("words").alias("source_size")), config
    )
    remainder = try_mod("target", "source_size")
    epochs = zeroifnull(
        F.round(try_divide(col("target") - remainder, "source_size"))
    ).cast("int")
    targets = targets.withColumns(
        {
            "epochs": epochs,
            "wanted": remainder,
            "adds": 2 * remainder < col("source_size"),
        }
    )
    targets = _broadcast_source_stats(stored(targets))

    position, words, remaining_words, is_addition, cutoff, gap = (
        col(name) for name in ("place", "words", "wanted", "adds", "cut", "gap")
    )
    cutoff_slices = stored(
        _find_cutoff_rows(slice_totals.join(targets, "origin"), "slice").drop("words")
    )
    cutoff_docs = _find_cutoff_rows(
        sliced.join(_broadcast_source_stats(cutoff_slices), ["origin", "slice"]),
        "place",
    )
    target_gap = when(is_addition, remaining_words).otherwise(words - remaining_words)
    cutoffs = stored(
        cutoff_docs.select("origin", position.alias("cut"), target_gap.alias("gap"))
    )
    reduces_gap = when(is_addition, position >= cutoff).otherwise(
        position <= cutoff
    ) & (F.abs(words - gap) < gap)
    adjusted_position = F.min(when(reduces_gap, struct(F.abs(words - gap), "place")))[
        "place"
    ].alias("moved")
    candidates = sizes.join(targets, "origin").join(
        _broadcast_source_stats(cutoffs), "origin", "left"
    )
    return candidates.groupBy(
        "origin", "source_size", "target", "epochs", "adds", "cut"
    ).agg(adjusted_position)


def _find_cutoff_rows(rows: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row where the running word count reaches ``wanted``, with ``wanted`` set to the remainder."""
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = col("wanted") - zeroifnull(F.sum("words").over(preceding_window))
    return rows.withColumn("wanted", remaining_words).filter(
        "0 < wanted AND wanted <= words"
    )


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, subject to each source's cap (water-filling).

    Sources saturate in order of cap divided by weight. Assuming that exactly the preceding sources are saturated
    gives a lower bound on the words per unit of weight, and the largest bound is the true value. The
    unpartitioned windows only process one row per source.
    """
    sources = sources.withColumn("weight", _source_weight(config.weights))
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    saturation_window = Window.orderBy(try_divide(cap, weight), "origin")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum(when(weight > 0, cap)).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    lower_bound = try_divide(
        F.sum("source_size").over(full_window) * float(config.total)
        - zeroifnull(allocated),
        remaining_weight,
    )
    target = least(cap, weight * zeroifnull(F.max("bound").over(full_window)))
    return sources.withColumn("bound", lower_bound).select(
        "origin", "source_size", target.alias("target")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _hash_to_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def _permute_index(number: Column, count: Column, key: Column) -> Column:
    """Map ``number`` through a pseudorandom permutation of ``range(count)`` without sorting or reading other rows.

    Uses the swap-or-not shuffle (Hoang et al., "An Enciphering Scheme Based on a Card Shuffle", 2012). Each
    round pairs up all indices, and a pseudorandom bit decides whether each pair is swapped.
    """

    def swap_or_not(index: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - index, count)
        return when(
            xxhash64(key, round_number, greatest(index, partner)) < 0, partner
        ).otherwise(index)

    return aggregate(sequence(lit(1), lit(64)), number, swap_or_not)


def _make_split_node(
    low: Column, high: Column, first: Column, start: Column, stop: Column
) -> Column:
    """Build a tree node for a source's block range ``start:stop`` within the shard range ``low:high``."""
    shard_range = low.alias("low"), high.alias("high")
    return struct(
        *shard_range, first.alias("first"), start.alias("start"), stop.alias("stop")
    )


def _count_sampled_before(
    position: Column, blocks: Column, sample_size: Column, key: Column
) -> Column:
    """Count the sampled blocks before ``position`` in a random sample of ``sample_size`` out of ``blocks``.

    The range is bisected until ``position`` is reached, with a hypergeometric draw at each split. A given range
    always produces the same draw, so the counts for all positions are consistent with a single sample.
    """

    def make_state(
        start: Column, stop: Column, n_inside: Column, n_before: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            stop.alias("stop"),
            n_inside.alias("inside"),
            n_before.alias("before"),
        )

    def bisect_step(state: Column, _: Column) -> Column:
        start, stop, n_inside, n_before = (
            state[name] for name in ("start", "stop", "inside", "before")
        )
        mid = shiftright(start + stop + 1, 1)

        def select_half(n_left: Column) -> Column:
            right_half = make_state(mid, stop, n_inside - n_left, n_before + n_left)
            return when(
                position < mid, make_state(start, mid, n_left, n_before)
            ).otherwise(right_half)

        n_left = _sample_hypergeometric(
            stop - start, mid - start, n_inside, xxhash64(key, start, stop)
        )
        return when(position == start, state).otherwise(let(n_left, select_half))

    zero = lit(0).cast("long")
    return aggregate(
        sequence(lit(1), lit(64)),
        make_state(zero, blocks, sample_size, zero),
        bisect_step,
    )["before"]


def _sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample from the hypergeometric distribution using the Gumbel-max trick.

    Outcomes more than ``5 * sqrt(draws)`` from the mean are skipped. Their total probability is below 1e-21,
    which the 53-bit noise could not represent anyway.
    """
    mean = successes / population * draws
    radius = 5 * sqrt(draws)
    min_outcome = greatest(lit(0), draws + successes - population, floor(mean - radius))
    max_outcome = least(successes, draws, ceil(mean + radius))

    def make_state(log_odds: Column, best_score: Column, outcome: Column) -> Column:
        return struct(
            log_odds.alias("odds"),
            struct(best_score.alias("score"), outcome.alias("outcome")).alias("best"),
        )

    def update_best(state: Column, outcome: Column) -> Column:
        gumbel_noise = -log(-log(_hash_to_uniform(key, outcome)))
        candidate = struct(
            (state["odds"] + gumbel_noise).alias("score"), outcome.alias("outcome")
        )
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return struct(
            (state["odds"] + log(pmf_ratio)).alias("odds"),
            greatest(state["best"], candidate).alias("best"),
        )

    return aggregate(
        sequence(min_outcome, max_outcome),
        make_state(lit(0.0), lit(-math.inf), min_outcome),
        update_best,
    )["best"]["outcome"]
