import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotekeep.llm import queries, tokens
from quotekeep.llm.ragged import iter_text_batches
from quotekeep.llm.tokens import BpeEncoder, Vocabulary, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
    words,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u3000'stmd1é٣😀!",
    "re",
    "ve",
    "ll",
    "aa",
    "  ",
    "'S",
]
FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BpeEncoder(vocabulary)


def encode_texts(encoder, texts):
    batches = iter_text_batches(pa.array(texts, pa.string()))
    return [
        ids for batch in batches for ids in encoder.encode(batch).to_arrow().to_pylist()
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 0)
    uncached_encoder = BpeEncoder(vocabulary)
    for text in (generate_text(1, 50), "x<|endoftext|>" + generate_text(1, 80)):
        assert encode_texts(uncached_encoder, [text]) == [library_ids(text)]


def test_counts_tokens_in_edge_case_and_very_long_rows(spark, vocabulary, library_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 400_000)),
        (2, "a" * 100_001),
        (3, "".join(words(2, 10_000))),
        (4, " " * 5000),
    ]
    counts_df = count_tokens(documents(spark, rows).coalesce(1), vocabulary).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(
        counts_df.collect(), [(doc_id, len(library_ids(text))) for doc_id, text in rows]
    )


def test_replaces_conflicting_column_without_shuffle(spark, vocabulary):
    docs = documents(
        spark,
        [(1, "two tokens", "old", 7)],
        "doc_id long, text string, n_tokens string, `a.b` int",
    )
    counts_df = count_tokens(docs, vocabulary)
    assert counts_df.collect() == [(1, "two tokens", 2, 7)]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_token_counts_query_covers_every_document(spark, typical_folder, library_ids):
    texts = read_table_rows(typical_folder, "documents", "doc_id", "text")
    rows = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    assert_same_rows(
        queries.token_counts(spark, typical_folder).collect(),
        [(*row, row[2] > 512) for row in rows],
    )
