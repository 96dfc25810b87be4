import random

import pytest

from quotekeep.llm import queries
from quotekeep.llm.line_dedup import EditDistanceConfig, dedup_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    add_conflicting_columns,
    words,
)


def distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows, config: EditDistanceConfig) -> list[tuple]:
    """Deduplicate by comparing each line with all earlier lines that pass the length and token overlap filters."""
    seen, by_length, results = set(), {}, []
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            tokens = line.encode().split() if config.unit == "word" else line
            token_set, is_duplicate = set(tokens), line in seen
            if not is_duplicate and len(tokens) >= config.min_length:
                lengths = range(
                    len(tokens) - config.bound, len(tokens) + config.bound + 1
                )
                length_matches = (
                    entry for length in lengths for entry in by_length.get(length, ())
                )
                candidates = (
                    candidate
                    for candidate, candidate_set in length_matches
                    if len(token_set - candidate_set) <= config.bound
                )
                is_duplicate = any(
                    distance(tokens, candidate) <= config.bound
                    for candidate in candidates
                )
                by_length.setdefault(len(tokens), []).append((tokens, token_set))
            seen.add(line)
            if is_duplicate and line.encode().strip():
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
        results.append((doc_id, "\n".join(kept_lines), removed_indices))
    return results


def generate_near_duplicate_lines(separator: str) -> list[tuple]:
    """Generate documents of lines over a four-symbol alphabet, each a few random edits away from another line."""
    rng = random.Random(5)
    lines = [
        rng.choices("abé😀", k=length) for length in (2, 4, 5, 9, 15, 16, 19, 24, 32)
    ]
    while len(lines) < 300:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 5)):
            position = rng.randint(0, len(line))
            line[position : position + rng.randint(0, 1)] = rng.choices(
                "abé😀", k=rng.randint(0, 1)
            )
        lines.append(line)
    rng.shuffle(lines)
    return [
        (start, "\n".join(map(separator.join, lines[start : start + 5])))
        for start in range(0, 300, 5)
    ]


@pytest.mark.parametrize(
    "edits",
    [
        EditDistanceConfig(1, "word", 4),
        EditDistanceConfig(2, "word", 5),
        EditDistanceConfig(0, "word", 1),
        EditDistanceConfig(1, "character", 8),
        EditDistanceConfig(3, "character", 6),
    ],
    ids=str,
)
def test_dedup_lines_matches_brute_force(spark, edits):
    rows = generate_near_duplicate_lines(" " if edits.unit == "word" else "")
    assert_same_rows(
        dedup_lines(documents(spark, rows), edits).collect(),
        brute_force_dedup(rows, edits),
    )


def test_handles_edge_case_rows(spark, either_join):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "shared\n\n\nown\nshared\n"),
        (None, "shared\nlast"),
        (-1, "own"),
    ]
    expected = [(*row, []) for row in EDGE_CASE_ROWS] + [
        (1, "shared\n\n\n", [3, 4]),
        (None, "last", [0]),
        (-1, "own", []),
    ]
    assert_same_rows(dedup_lines(documents(spark, rows)).collect(), expected)


def test_handles_very_long_lines_and_documents(spark):
    line = words(1, 100_000)
    texts = [
        line,
        line[:-1] + ["x"],
        ["y", *line[1:-1], "z"],
        ["no"] * 50_000,
        ["no"] * 50_001,
        ["again\n"] * 50_000,
    ]
    deduped_rows = (
        dedup_lines(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.removed_lines) for row in deduped_rows] == [0, 1, 0, 0, 1, 49_998]


def test_keeps_only_first_occurrence_of_templated_line(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "concat('the page was seen by ', id, ' readers so far') text"
    )
    assert [
        row.doc_id for row in dedup_lines(docs_df).filter("text <> ''").collect()
    ] == [0]


def test_handles_empty_input_and_conflicting_column_names(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(1, "a\na")]), "key", "line", "removed_lines"
    )
    assert dedup_lines(docs_df).collect() == [(1, "a", "key", "line", [1])]
    assert dedup_lines(docs_df.limit(0)).collect() == []


def test_deduplicated_lines_query_matches_brute_force(spark, typical_folder):
    deduped_df = queries.deduplicated_lines(spark, typical_folder).drop("n_removed")
    assert_same_rows(
        deduped_df.collect(),
        brute_force_dedup(
            read_table_rows(typical_folder, "documents", "doc_id", "text"),
            EditDistanceConfig(),
        ),
    )
