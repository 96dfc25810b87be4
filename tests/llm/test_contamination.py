import re

import pytest

from quotekeep.llm.contamination import (
    _build_benchmark_ngrams,
    _find_ngram_matches,
    decontaminate,
    find_contamination,
)
from quotekeep.workspace import stored
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    uses_python_udf,
    add_conflicting_columns,
    words,
)

BENCHMARK_WORDS = words(1, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:15])),
    (3, "Élan, quick fox"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
    (6, "row twice"),
    (7, "zz " * 12),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "Start: " + "_, ".join(BENCHMARK_WORDS).upper() + ". End"),
    (2, " ".join(BENCHMARK_WORDS[:9] + ["x"] + BENCHMARK_WORDS[9:18])),
    (
        3,
        " ".join(
            BENCHMARK_WORDS[:10] + ["x"] + BENCHMARK_WORDS[20:] + BENCHMARK_WORDS[:10]
        ),
    ),
    (4, "élan quick fox"),
    (5, "Élan\nQUICK-fox"),
    (6, generate_text(2, 200_000) + " " + " ".join(BENCHMARK_WORDS[-10:])),
    (7, "zz " * 3000),
    (None, "a nameless item"),
]


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text):
    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_tokens), 10)
        ngrams = (
            {
                tuple(item_tokens[start : start + n])
                for start in range(len(item_tokens) - n + 1)
            }
            if item_tokens
            else ()
        )
        for start in range(len(tokens)):
            if tuple(tokens[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return len(tokens), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.fixture
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS, "item_id long, text string")


def test_find_contamination_matches_brute_force(spark, benchmark, either_join):
    result_df = find_contamination(documents(spark, ROWS), benchmark).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert_same_rows(
        result_df.collect(),
        [(doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS],
    )


def test_drops_only_contaminated_documents(spark, benchmark):
    clean_rows = [row for row in ROWS if not brute_force_contamination(row[1])[1]]
    assert_same_rows(
        decontaminate(documents(spark, ROWS), benchmark).collect(), clean_rows
    )


def test_span_removal_preserves_remaining_text(spark, benchmark):
    rows = [
        (1, " (Keep, Élan quick FOX! and this;\nnameless item"),
        (2, "row twice."),
        (3, "Clean,  so "),
        (4, None),
    ]
    cleaned_df = decontaminate(documents(spark, rows), benchmark, remove="spans")
    assert_same_rows(
        cleaned_df.collect(), [(1, " (Keep, and this;\n"), (2, ""), *rows[2:]]
    )


def test_handles_conflicting_column_names(spark, benchmark):
    docs_df = add_conflicting_columns(
        documents(spark, [(1, "row twice")]), "key", "words", "spans"
    )
    result = find_contamination(docs_df, benchmark).first()
    assert (result.key, result.words, result.spans) == ("key", "words", [(0, 2)])


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert_same_rows(
        decontaminate(documents(spark, EDGE_CASE_ROWS), benchmark.limit(0)).collect(),
        EDGE_CASE_ROWS,
    )


def test_ngram_matching_uses_broadcast_join_without_python_udf(spark, benchmark):
    matches_df = _find_ngram_matches(
        documents(spark, EDGE_CASE_ROWS), _build_benchmark_ngrams(benchmark, 10)
    )
    assert "BroadcastHashJoin [xxhash64" in get_physical_plan(
        matches_df
    ) and not uses_python_udf(matches_df)


def test_report_prunes_text_column_before_join(spark, benchmark, either_join):
    report_df = find_contamination(
        stored(documents(spark, EDGE_CASE_ROWS)), benchmark
    ).drop("text")
    nodes_above_scan = get_physical_plan(report_df).split("FileScan")[0].splitlines()
    assert "Join" in get_physical_plan(report_df) and not any(
        "text#" in node for node in nodes_above_scan[:-2]
    )
