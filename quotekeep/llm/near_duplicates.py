"""Groups of near duplicates: banded MinHash proposes, b-bit estimates filter, full shingle sets confirm.

Identical texts become one node before anything is compared. The rest takes two passes:

1. Each member of a band's bucket is tried against the bucket's least member. That links a crowd of near
   copies, however large, in linear work.
2. Where a bucket still holds several groups, the members outside its largest group are held against the
   members of the other groups, in tiles of bounded size. These links join whole groups, so their graph is small.

So every two texts that share a bucket end up either compared or already connected. No bucket is capped and
its pairs never become rows: a text goes to a tile once, if it has a plausible partner there, and the tile
gives back no more links than it has texts.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sha2,
    stack,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from quotekeep.functions.conditions import all_of
from quotekeep.llm.frames import (
    matching,
    filter_duplicate_keys,
    text_or_empty,
    join_document_lookup,
)
from quotekeep.llm.minhash import MinHashConfig
from quotekeep.llm.ragged import Ragged, lengths_to_offsets, iter_text_batches
from quotekeep.operators.components import connected_components
from quotekeep.session import register_pickle_by_value
from quotekeep.workspace import stored

register_pickle_by_value(__name__)

# Approximate limits on texts and shingles for each side of a tile, whichever is reached first.
TILE_TEXTS = 1024
TILE_SHINGLES = 1 << 19


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and ``kept`` is true
    if that is the row's own id. Words are split on ASCII whitespace, and A to Z are lowercased. Texts are
    compared without truncation. Null texts and texts with no words never match anything, including each other.

    Rows with null or duplicate ids are clustered by their own texts. ``component_id`` is null only if the
    component has no non-null id. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, minhash).drop("node")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, with its columns unchanged.

    The row with the smallest id is kept, and ties are broken by the sort order of the rows' JSON. Rows with no
    words belong to no component and are always kept.
    """
    assignments = _assign_components(docs, minhash, "root").filter(
        col("n_shingles") > 0
    )
    tied_roots = (
        assignments.filter("kept").groupBy("root").count().filter(col("count") > 1)
    )
    dropped_or_tied = assignments.join(tied_roots, "root", "left").filter(
        ~col("kept") | col("count").isNotNull()
    )
    dropped_or_tied = stored(
        dropped_or_tied.select(
            struct("doc_id", "node").alias("key"), "kept", "root"
        ).distinct()
    )
    key = struct("doc_id", _text_digest())
    kept_docs = join_document_lookup(
        docs, key, dropped_or_tied.select("key"), keep=isnull
    )
    if dropped_or_tied.filter("kept").isEmpty():
        return kept_docs
    tied_docs = docs.select(struct("*").alias("row"), key.alias("key")).join(
        dropped_or_tied.filter("kept"), "key"
    )
    return kept_docs.union(
        tied_docs.groupBy("root")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )


def _text_digest() -> Column:
    """Return a 128-bit hash of the text, used as its node id."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16).alias("node")


def _assign_components(
    docs: DataFrame, minhash: MinHashConfig, *extra: str
) -> DataFrame:
    sketches = docs.select(
        "doc_id", _text_digest(), minhash.sketch(text_or_empty()).alias("sketch")
    )
    sketches = stored(sketches.select("doc_id", "node", "sketch.*"))
    nodes = stored(
        sketches.filter(col("n_shingles") > 0).drop("doc_id").dropDuplicates(["node"])
    )
    load = greatest("n_shingles", lit(TILE_SHINGLES // TILE_TEXTS)).alias("load")
    bucket_members = stored(
        filter_duplicate_keys(
            nodes.select("node", load, posexplode("bands").alias("band", "bucket")),
            "bucket",
        )
    )
    candidate_nodes = stored(bucket_members.select("node").distinct())
    texts = stored(
        matching(
            docs.select(_text_digest(), "text"), candidate_nodes, "node"
        ).dropDuplicates(["node"])
    )
    nodes = matching(nodes, candidate_nodes, "node")

    components = connected_components(
        _confirm(
            _build_bucket_min_tiles(bucket_members, nodes, minhash), texts, minhash
        )
    )
    cross_tiles = _build_cross_component_tiles(
        _with_component_root(bucket_members, components), nodes, minhash
    )
    merged_roots = connected_components(_confirm(cross_tiles, texts, minhash))
    components = merged_roots.union(
        _with_component_root(components.toDF("member", "node"), merged_roots).select(
            "member", "root"
        )
    )
    clustered_docs = stored(
        _with_component_root(
            sketches.select("doc_id", "node", "n_shingles"), components
        )
    )

    min_ids = clustered_docs.groupBy("root").agg(F.min("doc_id").alias("least_id"))
    component_id = when(col("n_shingles") > 0, col("least_id")).otherwise(col("doc_id"))
    result_cols = component_id.alias("component_id"), component_id.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    return clustered_docs.join(stored(min_ids), "root").select(
        "doc_id", "n_shingles", *result_cols, "node", *extra
    )


def _with_component_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_bucket_min_tiles(
    bucket_members: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Build tiles that compare each bucket's minimum node, as the probe (``asks``), with its other members."""
    min_nodes = stored(
        bucket_members.groupBy("bucket").agg(F.min("node").alias("least"))
    )
    pairs = (
        bucket_members.join(min_nodes, "bucket")
        .filter("node <> least")
        .select("node", "load", "least")
        .distinct()
    )
    pairs = pairs.join(nodes.select("node", struct("*").alias("one")), "node")
    pairs = pairs.join(
        nodes.select(col("node").alias("least"), struct("*").alias("other")), "least"
    )
    pairs = stored(
        pairs.filter(_is_candidate_pair(col("one"), col("other"), minhash)).drop(
            "one", "other"
        )
    )
    pairs = pairs.join(
        stored(pairs.groupBy("least").agg(F.sum("load").alias("total"))), "least"
    )
    unpivoted_nodes = stack(lit(2), "least", lit(True), "node", lit(False)).alias(
        "node", "asks"
    )
    tiles = pairs.select(
        xxhash64("least", _node_slice_id("total")).alias("tile"), unpivoted_nodes
    )
    return tiles.withColumn("root", col("node"))


def _build_cross_component_tiles(
    bucket_members: DataFrame, nodes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Build tiles that compare texts outside a bucket's largest component with members of its other components."""
    component_loads = bucket_members.groupBy("bucket", "root").agg(
        F.sum("load").alias("load")
    )
    largest_root = F.max(struct("load", "root"))["root"].alias("main")
    load_aggs = F.sum("load").alias("total"), (F.sum("load") - F.max("load")).alias(
        "outside"
    )
    buckets = stored(
        component_loads.groupBy("bucket")
        .agg(largest_root, *load_aggs)
        .filter("outside > 0")
    )
    member_sketches = stored(bucket_members.join(buckets, "bucket").join(nodes, "node"))
    signature_cols = [f"word_{n}" for n in range(minhash.signature_words)]
    band_cols = [f"key_{n}" for n in range(minhash.bands)]

    def assign_tiles(
        rows: DataFrame, alias: str, own_load_col: str, other_load_col: str
    ) -> DataFrame:
        """Assign each row to one slice of its own join side and replicate it across all slices of the other side.

        The signature and earlier band keys are flattened into non-nullable columns, which keeps the generated
        code per pair short. Keys from the row's own band onward are replaced by a side-specific sentinel.
        """
        sentinel = xxhash64(lit(alias))
        flat_cols = {
            name: coalesce(col("signature")[n], sentinel)
            for n, name in enumerate(signature_cols)
        }
        flat_cols |= {
            name: coalesce(when(col("band") > n, col("bands")[n]), sentinel)
            for n, name in enumerate(band_cols)
        }
        other_slices = explode(
            sequence(lit(0), ceil(col(other_load_col) / TILE_SHINGLES) - 1)
        )
        rows = rows.withColumns(
            flat_cols | {own_load_col: _node_slice_id(own_load_col)}
        ).withColumn(other_load_col, other_slices)
        tile = xxhash64("bucket", "outside", "total").alias("tile")
        return rows.select(
            tile, "node", "root", "main", "n_shingles", *flat_cols
        ).alias(alias)

    def build_sketch(alias: str) -> Column:
        return struct(
            f"{alias}.n_shingles",
            array(*(f"{alias}.{name}" for name in signature_cols)).alias("signature"),
        )

    probe_side = assign_tiles(
        member_sketches.filter("root <> main"), "one", "outside", "total"
    )
    target_side = assign_tiles(member_sketches, "other", "total", "outside")
    # Match each pair only in its first shared band and in one direction to avoid redundant comparisons.
    is_first_shared_band = all_of(
        col(f"one.{name}") != col(f"other.{name}") for name in band_cols
    )
    is_canonical_order = expr("other.root = other.main OR other.root < one.root")
    join_condition = (
        expr("one.tile = other.tile")
        & is_first_shared_band
        & is_canonical_order
        & _is_candidate_pair(build_sketch("one"), build_sketch("other"), minhash)
    )
    probes = probe_side.join(target_side, join_condition, "semi").select(
        "tile", "node", "root", lit(True).alias("asks")
    )
    return probes.union(
        target_side.join(probe_side, join_condition, "semi").select(
            "tile", "node", "root", lit(False)
        )
    )


def _node_slice_id(load_col: str) -> Column:
    return pmod(xxhash64("node"), ceil(col(load_col) / TILE_SHINGLES))


def _is_candidate_pair(left: Column, right: Column, minhash: MinHashConfig) -> Column:
    """Return whether two sketches pass both the size filter and the estimated similarity filter."""
    sizes = left["n_shingles"], right["n_shingles"]
    estimate = minhash.similarity(left["signature"], right["signature"])
    return (100 * least(*sizes) >= minhash.percent * greatest(*sizes)) & (
        estimate >= minhash.least_estimate()
    )


def _confirm(tiles: DataFrame, texts: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Verify candidates (``tile, node, root, asks``) against full shingle sets and return the edges between roots."""

    def find_edges(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, minhash)

    tiles = tiles.groupBy("tile", "node", "root").agg(bool_or("asks").alias("asks"))
    return (
        tiles.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "node binary, root binary")
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHashConfig) -> pa.Table:
    """Return edges that merge each probe's component with every other component containing a near duplicate of it."""
    shingle_batches = (
        minhash.shingle_sets(batch)
        for chunk in tile["text"].chunks
        for batch in iter_text_batches(chunk)
    )
    shingle_sets = reduce(Ragged.extended, shingle_batches)
    _, root_indices, labels = np.unique(
        tile["root"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = shingle_sets.lengths
    counter = _IntersectionCounter(shingle_sets)
    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        intersections = counter.of(probe)
        merge_mask = np.zeros(len(root_indices), bool)
        merge_mask[
            labels[
                100 * intersections
                >= minhash.percent * (sizes[probe] + sizes - intersections)
            ]
        ] = True
        labels[merge_mask[labels]] = merge_mask.argmax()
    # Link each root directly to its component's minimum root, so there are no chains to traverse later.
    min_root_indices = root_indices[labels[root_indices]]
    return pa.table(
        {
            "node": tile["root"].take(root_indices),
            "root": tile["root"].take(min_root_indices),
        }
    ).filter(min_root_indices != root_indices)


class _IntersectionCounter:
    """Compute exact intersection sizes within a collection of sets.

    Each set is stored as a delta: its symmetric difference from the elements found in a majority of the sets. Two
    sets differ exactly where their deltas differ. Deltas are small in a cluster of similar sets, which is where
    many comparisons are needed.
    """

    def __init__(self, sets: Ragged):
        self._sizes = sets.lengths
        all_set_ids = np.arange(len(sets.lengths))
        _, element_ids, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        membership_keys = (
            np.repeat(all_set_ids, self._sizes) * len(counts) + element_ids
        )
        majority_keys = np.add.outer(
            all_set_ids * len(counts), np.flatnonzero(2 * counts > len(all_set_ids))
        ).ravel()
        set_ids, element_ids = np.divmod(
            np.setxor1d(membership_keys, majority_keys, assume_unique=True), len(counts)
        )
        self._departures = Ragged(
            element_ids,
            lengths_to_offsets(np.bincount(set_ids, minlength=len(all_set_ids))),
        )
        self._owners = Ragged(
            set_ids[np.argsort(element_ids)],
            lengths_to_offsets(np.bincount(element_ids, minlength=len(counts))),
        )

    def of(self, set_id: int) -> np.ndarray:
        """Return the intersection size of set ``set_id`` with every set, including itself."""
        delta = self._departures.row(set_id)
        delta_overlaps = np.bincount(
            self._owners.take(delta).values, minlength=len(self._sizes)
        )
        symmetric_diff_sizes = (
            len(delta) + self._departures.lengths - 2 * delta_overlaps
        )
        return (self._sizes[set_id] + self._sizes - symmetric_diff_sizes) // 2
