"""Detect credentials in text using only built-in DataFrame functions.

Each rule's pattern is converted to a trigram index query, and the regex runs only on the candidate
documents that satisfy it. A rule with no required trigrams, such as a hex string, runs on all documents.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    concat,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from quotekeep.functions.binding import let
from quotekeep.llm.frames import text_or_empty, join_document_lookup
from quotekeep.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
    collect_query_trigrams,
)
from quotekeep.workspace import stored


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    Leftmost, non-overlapping matches of ``pattern`` are reported if capture group ``group`` has at least
    ``min_length`` characters. The pattern must behave the same in Python and Java, and must not match
    the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT, group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Documented formats of common keys and tokens.
TOKEN_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_login", r"://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@"),
)
RULES = BASE_RULES + TOKEN_RULES
_MATCHES_SCHEMA = "array<struct<start:int,rule:int,end:int>>"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column of full matches as ``(kind, start, end)``, sorted by start, then rule order.

    Offsets are zero-based code point positions, and the end is exclusive. ``postings`` may be a precomputed
    full index of ``docs``; if omitted, only the postings that the rules need are built.

    Texts are scanned in full regardless of length, and null or empty texts have no matches. Rows with null
    or duplicate ids share postings, but each is verified against its own text. Empty input gives empty
    output, and an existing ``secrets`` column is replaced.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each its own kind")
    if any(re.fullmatch(rule.pattern, "") for rule in rules):
        raise ValueError("a pattern matches the empty string")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if postings is None:
        postings = build_trigram_postings(
            docs, only=collect_query_trigrams(queries.values())
        )
    candidates = stored(
        find_matching_documents(postings, queries).select(
            struct("doc_id").alias("key"), "names"
        )
    )
    kinds = lit([rule.kind for rule in rules])

    def verify_candidate(candidate: Column) -> dict[str, Column]:
        rule_matches = []
        for rule_index, rule in enumerate(rules):
            should_scan = (
                array_contains(candidate["names"], rule.kind)
                if rule.kind in queries
                else lit(True)
            )
            rule_matches.append(
                when(
                    should_scan, _find_rule_matches(text_or_empty(), rule, rule_index)
                ).otherwise(array().cast(_MATCHES_SCHEMA))
            )
        sorted_matches = sort_array(concat(*rule_matches))
        return {
            "secrets": transform(
                sorted_matches,
                lambda span: _make_secret_struct(kinds[span["rule"]], span),
            )
        }

    return join_document_lookup(
        docs,
        struct("doc_id"),
        candidates,
        verify_candidate,
        extra_bytes=32 * size("names"),
    )


def _make_secret_struct(kind: Column, span: Column) -> Column:
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's match spans. End offsets are the cumulative lengths of the gaps and matches."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            ends,
            matches,
            lambda end, match: struct(end - length(match), lit(rule_index), end),
        )
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return when(
            size(matches) > 0, array_compact(valid_spans).cast(_MATCHES_SCHEMA)
        ).otherwise(array().cast(_MATCHES_SCHEMA))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), compute_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan.

    Appending the sums one at a time would take quadratic time on a file with many matches.
    """

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    return let(
        values,
        lambda initial: aggregate(
            sequence(lit(0), ceil(log2(size(initial)))), initial, scan_step
        ),
    )
