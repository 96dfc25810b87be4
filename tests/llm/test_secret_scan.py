import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotekeep.llm import queries
from quotekeep.llm.secret_scan import RULES, TOKEN_RULES, SecretRule, find_secrets
from quotekeep.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    read_table_rows,
    add_conflicting_columns,
)

PLAIN_RULES = (
    RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
)
# All credentials in this file are fake test data.
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "😀é PassWord = 'hunter22' and API_KEY:" + "0a" * 12),
    (2, "secret:token: abcdefg, token=short, paſſword=abcdefg, toKen=abcdefg"),
    (3, "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + "\nxAKIAAKIA" + "7" * 12),
    (4, "f" * 23 + " " + "f" * 24),
    (5, generate_text(1, 200_000) + " passwd=at/the+end"),
    (6, "token=abcdef " * 20_000),
    (
        7,
        "gh"
        + "p_"
        + "Z" * 36
        + " xo"
        + "xb-"
        + "Z" * 10
        + " sk"
        + "_live_"
        + "Z" * 16
        + " AI"
        + "za"
        + "Z" * 35,
    ),
    (
        8,
        "-----BEGIN FAKE PRIVATE KEY----- eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ db://user:word@host.example",
    ),
    (None, "apikey=without_an_id"),
    (904, "secret=third_text"),
]


def brute_force_scan(text, rules=PLAIN_RULES + TOKEN_RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_findings(df):
    return [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in df.select("doc_id", "secrets").collect()
    ]


def test_spans_match_brute_force_scan(spark, either_join):
    expected = [(doc_id, brute_force_scan(text)) for doc_id, text in ROWS]
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    result_df = find_secrets(documents(spark, ROWS))
    assert_same_rows(collect_findings(result_df), expected)
    assert not uses_python_udf(result_df)


def test_prebuilt_index_supports_new_rules(spark):
    docs = documents(spark, ROWS[:14])
    rules = [
        SecretRule("city", "stanbul|one (id|key)"),
        SecretRule("wide", "😀é Pass"),
        RULES[0],
    ]
    result_df = find_secrets(docs, rules, postings=build_trigram_postings(docs))
    assert_same_rows(
        collect_findings(result_df),
        [(doc_id, brute_force_scan(text, rules)) for doc_id, text in ROWS[:14]],
    )


def test_only_rules_without_trigrams_bypass_index(spark):
    docs = documents(spark, ROWS[10:14])
    result_df = find_secrets(docs, postings=build_trigram_postings(docs).limit(0))
    assert {
        kind for _, spans in collect_findings(result_df) for kind, _, _ in spans
    } == {"hex"}
    assert_same_rows(
        collect_findings(find_secrets(docs, [RULES[2]])), collect_findings(result_df)
    )


def test_intersects_posting_lists(spark):
    postings = build_trigram_postings(
        documents(spark, [(1, "abc"), (2, "bcd ABC"), (3, "xyz")])
    )
    assert_same_rows(
        find_matching_documents(
            postings, {"q": build_trigram_query("abcd|xyz")}
        ).collect(),
        [(2, ["q"]), (3, ["q"])],
    )


@pytest.mark.parametrize(
    "pattern, terms",
    [
        ("AKIA[A-Z0-9]+", ["aki kia"]),
        ("(?i)api_?key", ["api key"]),
        ("ab[cd]e", ["abc bce", "abd bde"]),
        ("(abc)+x.*def", ["abc def"]),
        ("abc|.", [""]),
        ("[0-9a-f]{24,}", [""]),
    ],
)
def test_builds_trigram_query_from_regex(pattern, terms):
    assert build_trigram_query(pattern) == {frozenset(term.split()) for term in terms}
    assert (build_trigram_query(pattern) == MATCH_ALL) == (terms == [""])


REGEX_TEMPLATES = ["{}{}", "({}|{})", "({})+{}", "({})?{}", "({}){{2}}{}"]
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "ca", "é", ".", "[ab]", "[^a]", "[a-c]"]),
    lambda inner: st.builds(str.format, st.sampled_from(REGEX_TEMPLATES), inner, inner),
    max_leaves=10,
)


@settings(max_examples=400, deadline=None)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBéx")).lower()
    assert any(
        all(trigram in text for trigram in term)
        for term in build_trigram_query(pattern)
    )


def test_handles_empty_input_and_conflicting_column_names(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, "token=abcdef")]), "key", "names", "secrets"
    )
    assert find_secrets(docs).collect() == [
        (1, "token=abcdef", "key", "names", [("assign", 0, 12)])
    ]
    assert find_secrets(docs.limit(0)).collect() == []


def test_secret_report_query_covers_every_document(spark, typical_folder):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_table_rows(typical_folder, "documents", "doc_id", "text"):
        base_spans = brute_force_scan(text, PLAIN_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans) for rule in PLAIN_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
                format_spans(brute_force_scan(text)),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_report(spark, typical_folder).collect(), expected)
