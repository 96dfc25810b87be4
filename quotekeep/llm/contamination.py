"""Detect and remove benchmark contamination in a corpus, using only DataFrame functions.

The benchmark's distinct word n-grams are broadcast as a hash set. Every document n-gram probes it during
the scan, and hash matches are verified against the actual words to rule out collisions. Only matches are
shuffled. A benchmark too large to broadcast falls back to a shuffle join, with the same result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A benchmark has
``item_id`` and ``text`` columns; an item with at least one but fewer than ``window`` words is a single n-gram.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quotekeep.functions.binding import let
from quotekeep.llm.frames import (
    broadcast_if_small,
    document_key,
    text_or_empty,
    join_document_lookup,
)
from quotekeep.workspace import stored

# Java's regex engine compiles individually listed characters into a bit set. Ranges are ten times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"
_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Annotate each row with its benchmark overlap, overwriting existing columns of the same names.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matching n-gram of ``window``
    words. ``spans`` holds the ranges of matched words as zero-based, end-exclusive word offsets, and
    ``item_ids`` the sorted ids of the matching benchmark items.

    Texts are scanned in full regardless of length; null and empty texts have no words. Null ids and duplicate
    rows are preserved, each with the results for its own text. Duplicate items count once, and an item with a
    null id produces matches but is not listed. An empty benchmark matches nothing; empty input returns no rows.
    """
    ngrams_df = _build_benchmark_ngrams(benchmark, window)
    matches_df = stored(_find_ngram_matches(docs, ngrams_df))
    ngram_items_df = ngrams_df.select("window_id", explode("item_ids").alias("item_id"))
    matched_items_df = (
        matches_df.join(ngram_items_df, "window_id")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contamination_df = stored(
        _merge_hit_spans(matches_df).join(matched_items_df, "key", "left")
    )
    empty_item_ids = array().cast(ngrams_df.schema["item_ids"].dataType)

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        spans = coalesce(lookup_row["spans"], array().cast(_SPANS_SCHEMA))
        return {
            "n_hit": aggregate(
                spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "spans": spans,
            "item_ids": coalesce(lookup_row["item_ids"], empty_item_ids),
        }

    array_bytes = 32 * array_size("spans") + 32 * zeroifnull(array_size("item_ids"))
    docs_with_word_count = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(WORD)).cast("long")
    )
    return join_document_lookup(
        docs_with_word_count,
        document_key(),
        contamination_df,
        build_columns,
        extra_bytes=array_bytes,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop the rows that contain a benchmark n-gram, or remove only the matched spans from their text.

    Removing a span also removes its trailing separators. All other rows and columns are returned unchanged,
    including null texts, null ids and duplicates. See ``find_contamination`` for what counts as a match.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"cannot remove {remove!r}")
    matches_df = _find_ngram_matches(docs, _build_benchmark_ngrams(benchmark, window))
    if remove == "documents":
        return join_document_lookup(
            docs,
            document_key(),
            stored(matches_df.select("key").distinct()),
            keep=isnull,
        )

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        return {
            "text": when(lookup_row.isNull(), col("text")).otherwise(
                _remove_spans(col("text"), lookup_row["spans"])
            )
        }

    return join_document_lookup(
        docs,
        document_key(),
        stored(_merge_hit_spans(matches_df)),
        build_columns,
        extra_bytes=32 * size("spans"),
    )


def _tokenize_words() -> Column:
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(WORD), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct benchmark n-gram, with its id and the ids of the items that contain it."""
    if window < 1:
        raise ValueError("window must be positive")
    items_df = benchmark.select("item_id", _tokenize_words().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngram = explode(
        transform(starts, lambda start: F.slice("words", start, window))
    ).alias("wanted")
    ngrams_df = (
        items_df.select("item_id", ngram)
        .groupBy("wanted")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    return stored(
        ngrams_df.withColumn("window_id", unhex(md5(array_join("wanted", " "))))
    )


def _find_ngram_matches(docs: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Return every verified occurrence of a benchmark n-gram as ``key, start, end, window_id``."""
    ngram_lengths = sorted(
        row[0] for row in ngrams_df.select(size("wanted")).distinct().collect()
    )
    lookup_df = ngrams_df.select(
        xxhash64("wanted").alias("hash"), "wanted", "window_id"
    )
    lookup_df = broadcast_if_small(
        lookup_df, 16 * size("wanted") + octet_length(array_join("wanted", ""))
    )

    words_df = docs.select(
        document_key().alias("key"), _tokenize_words().alias("words")
    )
    positions_df = words_df.select(
        "*", posexplode_outer("words").alias("start", "word")
    )
    ranges_df = positions_df.select(
        "*", explode(lit(ngram_lengths).cast("array<int>")).alias("length")
    )
    doc_ngrams_df = ranges_df.select(
        "key", "start", F.slice("words", col("start") + 1, col("length")).alias("seen")
    )
    # Expressing equality as a range keeps the words out of the join key, so they are compared only on hash matches.
    words_equal = col("seen").between(col("wanted"), col("wanted"))
    matches_df = doc_ngrams_df.join(
        lookup_df, (xxhash64("seen") == col("hash")) & words_equal
    )
    return matches_df.select(
        "key", "start", (col("start") + size("seen")).alias("end"), "window_id"
    ).distinct()


def _merge_hit_spans(matches_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans. Its word count bounds how many there are."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = matches_df.withColumn(
        "opens", col("start") > prev_max_end
    ).withColumn("run", count_if("opens").over(window_spec))
    spans_df = numbered_df.groupBy("key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from ``text``.

    Segment 0 is the text before the first word; segment n is word n - 1 plus its trailing separators.
    """
    prefix = regexp_extract(text, "^" + _GAP, 0)
    segments = array_prepend(regexp_extract_all(text, lit(WORD + _GAP), 0), prefix)

    def drop_matched_segments(segments: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span["end"] + 1), 0)
        stops = array_append(
            transform(spans, lambda span: span["start"] + 1), size(segments)
        )
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(segments, start + 1, stop - start),
            )
        )

    return array_join(let(segments, drop_matched_segments), "")
