from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from quotekeep.llm import queries
from quotekeep.llm.packing import pack_best_fit, read_packed, write_packed
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
)

END = 50256


def unpack_segments(rows) -> Counter:
    """Validate each packed row's metadata and padding, and count its ``(doc_id, offset, ids)`` segments."""
    segments = Counter()
    for row in rows:
        ids = np.frombuffer(row.input_ids, f"<u{row.id_bytes}").tolist()
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert row.position_resets == [
            start for start in row.cu_seqlens if start < len(ids)
        ]
        assert set(ids[row.n_tokens :]) <= {END}
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens), strict=True
        ):
            segments[doc_id, offset, tuple(ids[start:end])] += 1
    return segments


def expected_segments(rows, library_ids, row_length: int) -> Counter:
    tokenized_docs = [(doc_id, [*library_ids(text), END]) for doc_id, text in rows]
    return Counter(
        (doc_id, start, tuple(ids[start : start + row_length]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), row_length)
    )


@given(st.data(), st.integers(1, 40))
def test_best_fit_selects_fullest_bin_that_fits(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity)))
    remaining = {}
    for length, bin_id in zip(lengths, pack_best_fit(lengths, capacity), strict=True):
        assert remaining.get(bin_id, capacity) == min(
            (space for space in remaining.values() if space >= length), default=capacity
        )
        remaining[bin_id] = remaining.get(bin_id, capacity) - length


def test_round_trips_edge_case_and_oversized_documents(
    spark, vocabulary, library_ids, workspace
):
    boundary_rows = [(count, " the" * count) for count in (61, 62, 63, 125)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (1, generate_text(1, 60_000)),
        (2, "in <|endoftext|> the middle"),
    ]
    write_packed(
        documents(spark, rows),
        vocabulary,
        workspace.path("out"),
        row_length=63,
        shard_text_bytes=100_000,
    )
    packed = read_packed(spark, workspace.path("out")).collect()
    assert unpack_segments(packed) == expected_segments(rows, library_ids, 63)
    assert len({row.shard for row in packed}) > 3


def test_output_files_are_memory_mappable_and_never_overwritten(
    spark, vocabulary, library_ids, tmp_path
):
    docs = documents(
        spark,
        [(1, "a b c", "x", 5), (2, "d", "y", 6)],
        "doc_id int, text string, shard string, ids int",
    )
    write_packed(docs, vocabulary, str(tmp_path), row_length=8)
    with pytest.raises(FileExistsError):
        write_packed(docs.limit(1), vocabulary, str(tmp_path))
    matrix = np.load(tmp_path / "000000.ids.npy", mmap_mode="r")
    assert matrix.dtype == np.uint16
    assert matrix.tolist() == [
        [*library_ids("a b c"), END, *library_ids("d"), END, END, END]
    ]
    assert np.load(tmp_path / "000000.cu_seqlens.npy").tolist() == [0, 4, 6]
    assert np.unpackbits(np.load(tmp_path / "000000.resets.npy")).tolist() == [
        1,
        0,
        0,
        0,
        1,
        0,
        1,
        0,
    ]


def test_large_vocabulary_uses_uint32_ids(spark, vocabulary, workspace):
    left_ids, right_ids = np.divmod(vocabulary.pairs, vocabulary.size)
    large_vocabulary = replace(
        vocabulary,
        size=70_001,
        pairs=left_ids * 70_001 + right_ids,
        special_ids={b"<end>": 70_000},
    )
    write_packed(
        documents(spark, [(1, "")]),
        large_vocabulary,
        workspace.path("out"),
        row_length=2,
        end_token="<end>",
    )
    assert (
        np.frombuffer(
            read_packed(spark, workspace.path("out")).first().input_ids, "<u4"
        ).tolist()
        == [70_000] * 2
    )


def test_packing_is_independent_of_partitioning(spark, vocabulary, workspace):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 5 + doc_id % 7)) for doc_id in range(200)],
    )
    index_a, index_b = (
        write_packed(docs.repartition(n), vocabulary, workspace.path(str(n)), 64, 4000)
        for n in (1, 7)
    )
    assert sorted(index_a.collect()) == sorted(index_b.collect())


def test_duplicate_rows_do_not_skew_shards(spark, vocabulary, workspace):
    docs = documents(spark, [(7, generate_text(1, 20))] * 4000).coalesce(1)
    index = write_packed(docs, vocabulary, workspace.path("out"), 256, 60_000)
    shard_sizes = [row[1] for row in index.groupBy("shard").sum("n_tokens").collect()]
    assert max(shard_sizes) < sum(shard_sizes) / 5


def test_task_retries_do_not_lose_or_duplicate_tokens(
    spark, vocabulary, library_ids, workspace
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    rows = [(doc_id % 3, generate_text(doc_id % 3, 30)) for doc_id in range(90)]
    flaky_df = (
        documents(spark, rows)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, DOCUMENT_SCHEMA)
    )
    write_packed(flaky_df, vocabulary, workspace.path("out"), 64, 4000)
    assert unpack_segments(
        read_packed(spark, workspace.path("out")).collect()
    ) == expected_segments(rows, library_ids, 64)


def test_empty_input_returns_empty_index(spark, vocabulary, workspace):
    assert (
        write_packed(documents(spark, []), vocabulary, workspace.path("out")).collect()
        == []
    )
    assert read_packed(spark, workspace.path("out")).collect() == []


def test_packed_tokens_query_packs_all_tokens_with_minimal_padding(
    spark, typical_folder, library_ids
):
    packed = queries.packed_tokens(spark, typical_folder).collect()
    assert unpack_segments(packed) == expected_segments(
        read_table_rows(typical_folder, "documents", "doc_id", "text"),
        library_ids,
        2048,
    )
    assert sum(row.n_tokens for row in packed) > 0.99 * 2048 * len(packed)
