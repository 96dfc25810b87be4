import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quotekeep.llm import frames, mixing, queries
from quotekeep.llm.mixing import (
    MixConfig,
    _count_sampled_before,
    _permute_index,
    mix_sources,
    plan_mix,
    split_quotas,
)
from quotekeep.workspace import stored
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    read_table_rows,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 12 + ["Zeitung", "books", "books", "😀", "￥", None, None, None]
ROWS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 23), SOURCES[doc_id % 20])
    for doc_id in range(800)
]
ROWS += [(*row, "web") for row in EDGE_CASE_ROWS] + [(2000, "", "wordless")]
RECIPE = MixConfig((5, 2, 1), total=1.5, block_words=100, shard_blocks=20)


def expected_targets(sizes: dict) -> dict:
    """Compute per-source targets, capping each at twice the source size and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        uncapped_weight = sum(weights[name] for name in names if name not in capped)
        words_per_weight = (
            1.5 * sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {name: words_per_weight * weights[name] for name in names} | capped
        newly_capped = {
            name: 2 * sizes[name] for name in names if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.source, row.size) for row in plan], doc_sizes)
    source_sizes = {
        name: sum(size for _, source, size in doc_sizes if source == name)
        for _, name, _ in doc_sizes
    }
    for name, target in expected_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == name]
        assert all(
            row.source_size == source_sizes[name]
            and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert np.ptp([len(row.shards) for row in source_rows if row.size] or [0]) <= 1


def test_plan_meets_source_targets(spark):
    rows = [*ROWS, (3000, generate_text(1, 100_000), "tome")]
    plan = plan_mix(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA), RECIPE)
    assert_meets_targets(plan.collect(), rows)
    assert not uses_python_udf(plan)


def test_source_mix_query_meets_targets(spark, typical_folder):
    rows = read_table_rows(typical_folder, "documents", "doc_id", "text", "source")
    plan = queries.source_mix(spark, typical_folder)
    assert_meets_targets(plan.collect(), rows)
    totals = plan.groupBy("source", "target").sum("taken").collect()
    assert all(
        sampled_words == pytest.approx(target, rel=0.03)
        for _, target, sampled_words in totals
    )


def test_plan_is_independent_of_partitioning(spark, configure):
    docs = documents(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    baseline = plan_mix(docs.coalesce(1), RECIPE).collect()
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(plan_mix(docs.repartition(5), RECIPE).collect(), baseline)


def test_each_output_partition_is_a_shuffled_shard(spark, either_join):
    docs = documents(spark, ROWS, SOURCE_DOCUMENT_SCHEMA).withColumns(
        {name: lit(name) for name in ("shard", "size", "row", "key")}
    )
    mixed_df = mix_sources(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    assignments = mixed_df.select("doc_id", spark_partition_id()).collect()
    plan = plan_mix(docs, RECIPE).collect()
    assert Counter(assignments) == Counter(
        (row.doc_id, shard) for row in plan for shard in row.shards
    )
    first_shard = [doc_id or 0 for doc_id, shard in assignments if shard == 0]
    assert len(first_shard) < len(assignments) / 6 and first_shard != sorted(
        first_shard
    )


def test_shuffles_text_once_when_per_document_rows_exceed_broadcast_limit(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 4 * len(ROWS))
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    mixed_df = mix_sources(
        stored(documents(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)), RECIPE
    )
    assert (
        mixed_df._jdf.queryExecution().executedPlan().toString().count(" Exchange ")
        == 1
    )


def test_shard_assignment_is_independent_of_page_size(spark, monkeypatch):
    docs = documents(spark, ROWS, SOURCE_DOCUMENT_SCHEMA)
    baseline = plan_mix(docs, RECIPE).collect()
    monkeypatch.setattr(mixing, "PAGE_BLOCKS", 7)
    assert_same_rows(plan_mix(docs, RECIPE).collect(), baseline)


@pytest.mark.parametrize("count", [1, 2, 7, 64])
def test_permutation_is_bijective_with_uniform_first_draw(spark, count):
    draws = spark.range(2000 * count).selectExpr(
        f"id % {count} AS draw", f"id DIV {count} AS key"
    )
    blocks = draws.withColumn(
        "block", _permute_index(col("draw"), lit(count), col("key"))
    )
    assert (
        blocks.filter(col("block").between(0, count - 1))
        .select("key", "block")
        .distinct()
        .count()
        == 2000 * count
    )
    first_draw_counts = [
        frequency
        for _, frequency in blocks.filter("draw = 0").groupBy("block").count().collect()
    ]
    assert first_draw_counts == pytest.approx(
        [2000 / count] * count, abs=4 * math.sqrt(2000 / count)
    )


def test_accepts_weights_by_source_name(spark):
    plan = plan_mix(
        documents(spark, ROWS, SOURCE_DOCUMENT_SCHEMA),
        MixConfig({"web": 3, None: 1}, total=0.4),
    )
    sampled_words = dict(plan.groupBy("source").sum("taken").collect())
    assert sampled_words["books"] == 0 and sampled_words["web"] / sampled_words[
        None
    ] == pytest.approx(3, rel=0.03)


def test_split_quotas_has_exact_totals_and_expected_variance(spark):
    quotas = {"a": 30_000, "b": 9_000, "c": 1_002, "d": 1}
    allocations = split_quotas(
        documents(spark, quotas.items(), "origin string, quota long"),
        40_003,
        200,
        seed=1,
    ).collect()
    draws, shard_sizes = defaultdict(list), Counter()
    for origin, shard, first_draw, quota in allocations:
        draws[origin] += range(first_draw, first_draw + quota)
        shard_sizes[shard] += quota
    assert all(
        sorted(draws[origin]) == list(range(quota)) for origin, quota in quotas.items()
    )
    assert [shard_sizes[shard] for shard in range(200)] == [201] * 3 + [200] * 197
    assert np.var(
        [row.quota for row in allocations if row.origin == "a"]
    ) == pytest.approx(200 * 0.75 * 0.25, rel=0.3)


def test_split_follows_multivariate_hypergeometric_distribution(spark):
    def count_before(position):
        args = (lit(value).cast("long") for value in (position, 11, 4))
        return _count_sampled_before(*args, col("id")).alias(f"at_{position}")

    for before_3, before_7, frequency in (
        spark.range(10_000).groupBy(count_before(3), count_before(7)).count().collect()
    ):
        probability = (
            math.comb(3, before_3)
            * math.comb(4, before_7 - before_3)
            * math.comb(4, 4 - before_7)
            / math.comb(11, 4)
        )
        assert frequency / 10_000 == pytest.approx(
            probability, abs=4 * math.sqrt(probability / 10_000)
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    docs = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    assert [(row.target, row.taken) for row in plan_mix(docs, RECIPE).collect()] == [
        (0, 0)
    ] * len(rows)
    assert mix_sources(docs, RECIPE).collect() == []
