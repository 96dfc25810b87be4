"""Corpus queries with production settings. Each takes a Spark session and a data folder.

The folder is treated as read-only. It must contain ``<table>.parquet`` for each table that a query reads:
``documents (doc_id, text, source)``, ``labels (doc_id, quality)``, ``benchmark (item_id, text)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url, html)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from quotekeep.llm.contamination import find_contamination
from quotekeep.llm.frames import text_or_empty
from quotekeep.llm.html_text import extract_text
from quotekeep.llm.line_dedup import dedup_lines
from quotekeep.llm.mixing import MixConfig, plan_mix
from quotekeep.llm.near_duplicates import find_near_duplicates
from quotekeep.llm.neighbours import find_nearest_neighbours
from quotekeep.llm.packing import read_packed, write_packed
from quotekeep.llm.quality import fit_quality_model, score_quality
from quotekeep.llm.secret_scan import BASE_RULES, find_secrets
from quotekeep.llm.tokens import Vocabulary, count_tokens
from quotekeep.sources.spreading import repartition_if_small
from quotekeep.workspace import Workspace, join_path

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.7
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the data folder, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        spark.read.parquet(join_path(folder, f"{name}.parquet"))
    )


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the holdout set."""
    labels = spark.read.parquet(join_path(folder, "labels.parquet"))
    return labels.filter((col("quality") == 1) & ~_is_held_out()).select("doc_id")


def pack_in_workspace(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as binary shards to a new subfolder of the shared workspace, and read the packed rows back."""
    folder = Workspace(docs.sparkSession).path("packed")
    write_packed(docs, Vocabulary.load(TOKENIZER_FILE), folder)
    return read_packed(docs.sparkSession, folder)


def token_counts(spark: SparkSession, folder: str, *, limit: int = 512) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), Vocabulary.load(TOKENIZER_FILE)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, *, every: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each vector whose id is a multiple of ``every``."""
    return find_nearest_neighbours(
        read_table(spark, folder, "embeddings"), col("vec_id") % every == 0, k
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its assigned shards."""
    plan = plan_mix(read_table(spark, folder, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per base kind, a hash of those spans, and the spans of all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, either exactly or with one word of difference."""
    deduplicated_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained on the positive labels outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, folder))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text"
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into rows of 2,048 token ids, and return the rows as written to the binary shards."""
    return pack_in_workspace(read_table(spark, folder, "documents"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and which items match."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout set of documents, whose labels are never used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
