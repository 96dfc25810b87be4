from collections import Counter

import pytest
from pyspark.sql.functions import col, length, struct

from quotekeep.llm import bloom
from quotekeep.llm.frames import matching, join_document_lookup


def ids(rows):
    return Counter(row["id"] for row in rows.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passed_ids, rejected_ids = map(
        ids,
        bloom.split_by_bloom_filter(
            spark.range(50_000), spark.range(0, 50_000, 10), "id", 5_000
        ),
    )
    assert passed_ids + rejected_ids == Counter(range(50_000))
    assert passed_ids.keys() >= set(range(0, 50_000, 10))
    assert len(passed_ids) - 5_000 < 0.02 * 45_000


def test_over_capacity_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 16)
    passed_ids, rejected_ids = map(
        ids,
        bloom.split_by_bloom_filter(
            spark.range(20_480), spark.range(0, 20_480, 10), "id", 2_048
        ),
    )
    assert passed_ids.keys() >= set(range(0, 20_480, 10))
    assert 0.6 < len(rejected_ids) / 18_432 < 0.8


@pytest.mark.parametrize("known", [[], [(1,)], [(None,), (1,), (1,)]])
def test_null_and_duplicate_keys_go_to_exactly_one_split(spark, known):
    df = spark.createDataFrame(
        [("a", None), ("b", 1), ("b", 1), ("c", 2)], "block string, id long"
    )
    passed_df, rejected_df = bloom.split_by_bloom_filter(
        df, spark.createDataFrame(known, "id long"), "id", len(known)
    )
    assert passed_df.columns == rejected_df.columns == df.columns
    assert ids(passed_df) + ids(rejected_df) == ids(df)
    assert ids(passed_df)[1] == (2 if known else 0)


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        bloom.split_by_bloom_filter(
            spark.range(3), spark.range(3).select(col("id").cast("int")), "id", 3
        )


def test_lookup_results_match_across_join_strategies(spark, either_join):
    docs_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None), (None, 3)],
        "note string, doc_id long",
    )
    lookup_rows = [((1,), "one"), ((None,), "none"), ((9,), "nine")]
    lookup_df = spark.createDataFrame(
        lookup_rows, "key struct<doc_id:long>, note string"
    )
    join_key = struct("doc_id")

    joined_df = join_document_lookup(
        docs_df,
        join_key,
        lookup_df,
        lambda lookup: {"found": lookup["note"]},
        extra_bytes=length("note"),
    )
    expected = [
        ("a", 1, "one"),
        ("a", 1, "one"),
        ("b", 2, None),
        ("c", None, "none"),
        (None, 3, None),
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)
    matched_df = matching(docs_df.select(join_key.alias("key")), lookup_df, "key")
    assert sorted(row["note"] for row in matched_df.collect()) == ["none", "one", "one"]
