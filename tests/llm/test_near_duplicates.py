import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from quotekeep.llm import near_duplicates
from quotekeep.llm.minhash import MinHashConfig
from quotekeep.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from quotekeep.llm.ragged import Ragged, lengths_to_offsets
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words


def shingles(text) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(rows) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 75 * len(
            sets[left] | sets[right]
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (doc_id, len(sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


def test_clusters_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 8)
    rng, texts = random.Random(3), []
    for _ in range(300):
        text = words(rng.randrange(3), 100)
        for _ in range(rng.randint(2, 4)):
            text[rng.randrange(100)] = str(rng.random())
        texts.append(text)
    chain = words(9, 400)
    texts += [chain[start : start + 74] for start in range(0, 300, 10)] + [
        words(8, 74),
        words(8, 85)[11:],
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_clusters(rows)
    assert 100 < sum(row[3] for row in expected) < 295
    assert_same_rows(find_near_duplicates(documents(spark, rows)).collect(), expected)


def test_handles_short_and_very_long_texts(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        "a b",
        "A\t\vB ",
        "b a",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "",
        "",
        None,
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                long_text + " more",
                long_text[:500_000] + generate_text(2, 130_000),
            ]
        )
    )
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).collect(),
        brute_force_clusters(rows),
    )


def test_links_large_cluster_with_linear_work(spark, monkeypatch):
    tile_row_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(tiles, *args):
        tile_row_counts.append(tiles.select("tile", "node").distinct().count())
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 80)} ', id % 3000) AS text"
    )
    assert find_near_duplicates(docs).groupBy("component_id").count().collect() == [
        (0, 6000)
    ]
    assert sum(tile_row_counts) < 5 * 3000


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=9))
@settings(deadline=None, database=None)
def test_intersection_counts_match_python_sets(sets):
    members = np.array(
        [member for current in sets for member in sorted(current)], np.uint64
    )
    counter = near_duplicates._IntersectionCounter(
        Ragged(members, lengths_to_offsets(list(map(len, sets))))
    )
    for i, current in enumerate(sets):
        assert counter.of(i).tolist() == [len(current & other) for other in sets]


def test_keeps_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "One ID"),
        (None, "a text without an id"),
        (901, ""),
        (903, "THE same row twice"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("node", "kept", "key", "row")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [row for row in EDGE_CASE_ROWS if row[0] != 903] + [
        (901, ""),
        (903, "THE same row twice"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)
    assert find_near_duplicates(docs).count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_random_collisions(spark, bits):
    minhash = MinHashConfig(bits=bits)
    text_pairs = [
        (" ".join(words(seed, 154)), " ".join(words(seed, 204)[50:]))
        for seed in range(200)
    ]
    pairs_df = documents(spark, text_pairs, "one string, other string")
    pairs_df = pairs_df.select(
        *(
            minhash.sketch(col(name))["signature"].alias(name)
            for name in pairs_df.columns
        )
    )
    rows = pairs_df.select(
        minhash.similarity(col("one"), col("other")), size("one")
    ).collect()
    assert np.mean(rows, axis=0) == pytest.approx([0.5, 4 * bits], abs=0.012)
