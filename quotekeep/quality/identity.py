"""Entity resolution checks. The merge identifies a company by name and market, which are neither stable nor unique.

Raw records are pre-aggregated by distinct combination, so a heavily skewed item is reduced to a few
rows before any shuffle.
"""

import unicodedata
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    lower,
    pandas_udf,
    row_number,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from quotekeep.functions.conditions import all_of
from quotekeep.operators.components import connected_components
from quotekeep.schema import ITEM, KEY
from quotekeep.session import register_pickle_by_value
from quotekeep.warehouse.records import parse_raw_column
from quotekeep.workspace import checkpoint_df

register_pickle_by_value(__name__)


def find_key_collisions(records_df: DataFrame) -> DataFrame:
    """Find merge keys shared by multiple securities. The merge keeps only one security per key."""
    # Count first so that code lists are collected only for the few colliding keys.
    return (
        _count_code_observations(records_df)
        .withColumn("code_count", count("*").over(Window.partitionBy(*ITEM, "basdt")))
        .where(col("code_count") > 1)
        .groupBy(*KEY, "code_count")
        .agg(
            array_join(sort_array(collect_list("srtncd")), ",").alias("codes"),
            F.sum("rows").alias("row_count"),
        )
    )


def build_listing_periods(records_df: DataFrame) -> DataFrame:
    """Return each security's periods of unchanged name and market, using the most frequent pair per date."""
    frequency_window = Window.partitionBy("srtncd", "basdt").orderBy(
        desc("rows"), *ITEM
    )
    date_window = Window.partitionBy("srtncd").orderBy("basdt")
    listing = struct(*ITEM)
    daily_listings_df = (
        _count_code_observations(records_df)
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") == 1)
        .withColumn("starts", ~listing.eqNullSafe(lag(listing).over(date_window)))
        .withColumn("period", count_if("starts").over(date_window))
        .withColumn("is_last_day", lead("basdt").over(date_window).isNull())
    )
    return (
        daily_listings_df.groupBy("srtncd", *ITEM, "period")
        .agg(
            F.min("basdt").alias("first_date"),
            F.max("basdt").alias("last_date"),
            count("*").alias("day_count"),
            bool_or("is_last_day").alias("is_latest"),
        )
        .drop("period")
    )


def find_spelling_variants(quotes_df: DataFrame) -> DataFrame:
    """Find stored names that differ only in case, leading or trailing spaces, or Unicode composition.

    ``preferred_name`` is the most frequent spelling.
    """
    normalized_name_window = Window.partitionBy("folded")
    preferred_name = F.min(struct(-col("row_count"), "itmsnm")).over(
        normalized_name_window
    )["itmsnm"]
    return (
        quotes_df.where(isnotnull("itmsnm"))
        .groupBy("itmsnm")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "folded",
            lower(trim(pandas_udf(_normalize_unicode, StringType())("itmsnm"))),
        )
        .select(
            "itmsnm",
            "row_count",
            count("*").over(normalized_name_window).alias("spelling_count"),
            preferred_name.alias("preferred_name"),
        )
        .where(col("spelling_count") > 1)
    )


def resolve_issuers(records_df: DataFrame) -> DataFrame:
    """Map each code to its issuer: the connected component of codes and names linked by renames and code changes."""
    code_name_pairs_df = checkpoint_df(
        _filter_non_empty(records_df, "srtncd", "itmsnm")
        .select("srtncd", "itmsnm")
        .distinct()
    )
    # Represent each name by its minimum code so that the graph contains only code nodes.
    name_codes_df = code_name_pairs_df.groupBy("itmsnm").agg(
        F.min("srtncd").alias("name_code")
    )
    components_df = connected_components(
        code_name_pairs_df.join(name_codes_df, "itmsnm").select("srtncd", "name_code")
    )

    code_occurrences_df = code_name_pairs_df.select(
        "srtncd", lit(0).alias("names")
    ).union(name_codes_df.select("name_code", lit(1)))
    codes_df = (
        code_occurrences_df.groupBy("srtncd")
        .agg(F.sum("names").alias("names"))
        .join(components_df.withColumnRenamed("node", "srtncd"), "srtncd", "left")
        .select("srtncd", coalesce("root", "srtncd").alias("group_code"), "names")
    )
    group_sizes_df = codes_df.groupBy("group_code").agg(
        count("*").alias("code_count"), F.sum("names").alias("name_count")
    )
    return codes_df.join(group_sizes_df, "group_code").select(
        "srtncd", "group_code", "code_count", "name_count"
    )


def _filter_non_empty(records_df: DataFrame, *columns: str) -> DataFrame:
    return records_df.where(all_of(col(column) != "" for column in columns))


def _count_code_observations(records_df: DataFrame) -> DataFrame:
    """Count rows per code, name, market and date, excluding invalid dates."""
    return (
        _filter_non_empty(records_df, "srtncd", *ITEM)
        .groupBy("srtncd", *ITEM, parse_raw_column("basdt").alias("basdt"))
        .agg(count("*").alias("rows"))
        .where(isnotnull("basdt"))
    )


def _normalize_unicode(names: pd.Series) -> pd.Series:
    """Normalize names to NFC, which Spark has no built-in for. Runs once per distinct name, not per quote."""
    return names.map(partial(unicodedata.normalize, "NFC"))
