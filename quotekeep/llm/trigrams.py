"""A trigram inverted index, with Boolean queries that prefilter documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Text is lowercased before
indexing, so one index supports both case-sensitive and case-insensitive patterns.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import product
from operator import or_
from re import _constants as syntax
from re import _parser

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from quotekeep.functions.conditions import all_of
from quotekeep.llm.frames import text_or_empty

# Disjunctive normal form: a text satisfies a query if it contains all trigrams of at least one term.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset({frozenset()})
# Above this many alternatives, part of the pattern is omitted from the query, which only makes it less selective.
_MAX_ALTERNATIVES = 16


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _strings_to_query(*_analyse_sequence(_parser.parse(pattern)))


def build_trigram_postings(
    docs: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with a ``trigram, doc_id`` row for each distinct trigram in each full text.

    A full index can be stored and reused for any pattern. For a one-off scan, pass ``only`` to index just
    the trigrams that will be looked up. Null texts and texts under three characters produce no postings.
    """
    lowercased = docs.select("doc_id", lower(text_or_empty()).alias("text"))
    if only is None:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))."), 1))
        return lowercased.select(explode(trigrams).alias("trigram"), "doc_id")
    candidates = lowercased.select(
        explode(lit(sorted(only)).cast("array<string>")).alias("trigram"), "*"
    )
    return candidates.filter(contains("text", "trigram")).drop("text")


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Evaluate queries against the postings, returning ``doc_id`` and the ``names`` of the satisfied queries."""
    query_postings = postings.filter(
        col("trigram").isin(sorted(collect_query_trigrams(queries.values())))
    )
    doc_trigrams = query_postings.groupBy("doc_id").agg(
        collect_set("trigram").alias("held")
    )
    query_matches = []
    for name, query in queries.items():
        terms = [
            all_of(array_contains("held", trigram) for trigram in term)
            for term in sorted(map(sorted, query))
        ]
        query_matches.append(when(reduce(or_, terms), name))
    names = array_compact(array(*query_matches).cast("array<string>"))
    return doc_trigrams.select("doc_id", names.alias("names")).filter(size("names") > 0)


def collect_query_trigrams(queries: Iterable[TrigramQuery]) -> set[str]:
    """Return all trigrams referenced by the queries."""
    return {trigram for query in queries for term in query for trigram in term}


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Analyse a concatenation of regex nodes.

    Return the exact set of matching strings if it is small, otherwise None and a query that all matches satisfy.
    """
    suffixes, query, is_exact = {""}, MATCH_ALL, True
    for node in nodes:
        strings, node_query = _analyse_part(*node)
        if strings is not None and len(suffixes) * len(strings) <= _MAX_ALTERNATIVES:
            suffixes = {head + tail for head, tail in product(suffixes, strings)}
        else:
            query = _and_queries(
                _and_queries(query, _strings_to_query(suffixes)), node_query
            )
            is_exact = False
            suffixes = strings or {""}
    return (
        (suffixes, MATCH_ALL)
        if is_exact
        else (None, _and_queries(query, _strings_to_query(suffixes)))
    )


def _analyse_part(opcode, value) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}, MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.IN if all(member[0] is syntax.LITERAL for member in value):
            return _analyse_alternation(
                [_analyse_sequence([member]) for member in value]
            )
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            value[0] > 0
        ):
            return None, _strings_to_query(
                *_analyse_sequence(list(value[2]) * min(value[0], 3))
            )
    return None, MATCH_ALL


def _analyse_alternation(
    branches: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    if all(strings is not None for strings, _ in branches):
        return set().union(*(strings for strings, _ in branches)), MATCH_ALL
    return None, _simplify_terms(
        term for branch in branches for term in _strings_to_query(*branch)
    )


def _strings_to_query(
    strings: set[str] | None, fallback: TrigramQuery = MATCH_ALL
) -> TrigramQuery:
    if strings is None:
        return fallback
    return _simplify_terms(
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in strings
    )


def _and_queries(left_query: TrigramQuery, right_query: TrigramQuery) -> TrigramQuery:
    if (
        min(len(left_query), len(right_query)) > 1
        and len(left_query) * len(right_query) > _MAX_ALTERNATIVES
    ):
        return min(left_query, right_query, key=len)
    return _simplify_terms(
        left | right for left, right in product(left_query, right_query)
    )


def _simplify_terms(terms: Iterable[frozenset[str]]) -> TrigramQuery:
    """Drop redundant terms, which are strict supersets of another term."""
    terms = set(terms)
    return frozenset(term for term in terms if not any(other < term for other in terms))
