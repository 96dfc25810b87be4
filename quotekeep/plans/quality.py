"""Data quality reports for API payloads, raw files, fetch runs, stored quotes and company names."""

from pyspark.sql import DataFrame, SparkSession

from quotekeep.plans.common import (
    read_fetch_runs,
    history,
    raw_records,
    read_staged_quotes,
)
from quotekeep.quality import descriptors, feed, files, identity, payloads, quotes
from quotekeep.sources.datasets import read_dataset
from quotekeep.warehouse.records import build_quotes_for_runs


def payload_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each API payload as unreadable, an error response, empty or OK, and count its records.

    Without this check, an API failure is indistinguishable from a market holiday.
    """
    return payloads.build_status_report(read_dataset(spark, folder, "api_payloads"))


def payload_paging_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the pages of each fetch add up to the total record count reported by the API.

    An incomplete fetch is missing a page and should be retried.
    """
    return payloads.check_paging(read_dataset(spark, folder, "api_payloads"))


def run_row_count_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag runs that received no rows and dates for which no attempt succeeded.

    A failed run needs attention only while ``date_loaded`` is false.
    """
    return feed.check_row_counts(
        read_fetch_runs(spark, folder), raw_records(spark, folder)
    )


def raw_file_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, extra and reordered columns and malformed lines in each raw file.

    Detects schema drift before a positional reader loads values into the wrong columns.
    """
    return files.check_layout(read_dataset(spark, folder, "raw_files"))


def raw_file_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Report the inferred type of each column in each raw file.

    Shows what an explicit schema prevents: inconsistent types across files, and codes losing leading zeros.
    """
    return files.infer_column_types(read_dataset(spark, folder, "raw_files"))


def descriptor_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw values that would fail to load for each field of each schema descriptor.

    Use this to validate a new descriptor against the full feed before any load depends on it.
    """
    descriptors_df = read_dataset(spark, folder, "schema_descriptors")
    return descriptors.check_conformance(descriptors_df, raw_records(spark, folder))


def quote_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored quotes with inconsistent values or an incomplete key.

    Returns one row per quote and violated rule, so violations can be counted and investigated by rule.
    """
    return quotes.find_rule_violations(history(spark, folder))


def prior_close_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored quotes whose reported price change is inconsistent with the stored previous close.

    Either day's quote may be stale. If the share count also changed, a stock split is more likely.
    """
    return quotes.find_prior_close_mismatches(history(spark, folder))


def item_quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of trading dates on which a listed company has no stored quote.

    Dates before its first quote or after its last are not gaps, since it may not have been listed.
    """
    return quotes.find_quote_gaps(history(spark, folder))


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the weekdays to backfill for each market because they are missing or underloaded.

    A date is underloaded (``thin``) if it has less than half the market's median daily row count.
    """
    return quotes.find_backfill_candidates(history(spark, folder))


def raw_warehouse_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the latest raw records with the stored quotes, per date and market.

    Quotes that differ or are missing from the warehouse are the ones a backfill would affect.
    """
    received_df = build_quotes_for_runs(
        raw_records(spark, folder), read_fetch_runs(spark, folder)
    )
    return feed.reconcile_quotes(received_df, history(spark, folder))


def load_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each batch's load delay and how many of its quotes were outdated on arrival.

    Shows how long a day's values remain provisional and which batches arrived out of order.
    """
    return feed.measure_lateness(read_staged_quotes(spark, folder))


def merge_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge keys shared by different securities.

    The key includes the name but not the security code, so the warehouse keeps only one of them.
    """
    return identity.find_key_collisions(raw_records(spark, folder))


def item_listing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each security kept the same name and market.

    A rename or market transfer starts a new series in the warehouse; these periods show where to link them.
    """
    return identity.build_listing_periods(raw_records(spark, folder))


def name_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find company names that are stored with multiple spellings.

    The merge matches names exactly, so differences in case, surrounding spaces or Unicode normalization
    can split one company across keys.
    """
    return identity.find_spelling_variants(history(spark, folder))


def issuer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each security code to its issuer, following renames and code changes transitively.

    An issuer is identified by its smallest code, which can be used to group its full history.
    """
    return identity.resolve_issuers(raw_records(spark, folder))
