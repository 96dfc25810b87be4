"""Pipeline from raw documents to packed token ids: filter, deduplicate, decontaminate, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the data directory that contains the
labels and the benchmark. Every stage except the last preserves its input columns, including extra ones.
All stages process texts of any length without truncation and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quotekeep.llm.contamination import decontaminate
from quotekeep.llm.mixing import mix_sources
from quotekeep.llm.near_duplicates import drop_near_duplicates
from quotekeep.llm.quality import fit_quality_model, filter_by_quality_score
from quotekeep.llm.queries import (
    MIX_CONFIG,
    QUALITY_THRESHOLD,
    pack_in_workspace,
    read_table,
    read_trusted_ids,
)
from quotekeep.workspace import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Texts that are null or have no words are dropped, and duplicate rows get the same result. If there are
    no trusted documents, all remaining rows are kept.
    """
    return filter_by_quality_score(
        docs,
        fit_quality_model(docs, read_trusted_ids(spark, sf_dir)),
        QUALITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates, that of the smallest id, nulls last. Texts without words stay."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark n-gram, regardless of its id. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to match the source weights, using each row at most twice.

    A null source is treated as its own source, and a null text counts as zero words.
    """
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all rows, including duplicates and null ids. Null or empty text yields one EOS token."""
    return pack_in_workspace(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
