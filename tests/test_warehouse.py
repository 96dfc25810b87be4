"""Tests for how merges affect the warehouse table and its data files."""

from datetime import date, datetime
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    raise_error,
    sequence,
    struct,
    when,
)

from quotekeep.errors import IntegrityError
from quotekeep.plans import common_sql
from quotekeep.plans.warehouse import version_log_upkeep
from quotekeep.sources.table import Table
from quotekeep.warehouse.publishing import audit_and_publish
from quotekeep.warehouse.quotes import (
    extract_market_quotes,
    merge_quotes,
    quote_table,
    require_unique_keys,
)
from quotekeep.warehouse.rollback import merge_with_snapshot, roll_back_loads
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.warehouse.sums import price_sums, refresh_sums, sums_table
from quotekeep.warehouse.upkeep import compact_small_files
from tests.building import (
    QUOTE_DATE,
    as_tuples,
    files_by_partition,
    local_path,
    make_quote,
    quotes,
)
from tests.comparing import assert_same_rows, assert_same_table, run_sql

EARLIER = datetime(2023, 11, 1)
LATER = datetime(2023, 11, 4)
LATEST = datetime(2023, 11, 9)
OTHER_DAY = date(2023, 10, 31)
NEW_DAY = date(2023, 11, 2)
EXISTING_ROWS = [
    make_quote(),
    make_quote(itmsnm="Beta"),
    make_quote(basdt=OTHER_DAY),
    make_quote(basdt=None),
    make_quote(itmsnm=None, basdt=None),
]
UPSERT_BATCH = [
    make_quote(clpr=None, update_ts=LATER),
    make_quote(itmsnm="Beta", clpr=999, update_ts=EARLIER),
    make_quote(basdt=None, clpr=101),
    make_quote(basdt=NEW_DAY),
]
MERGED_ROWS = [
    UPSERT_BATCH[0],
    EXISTING_ROWS[1],
    EXISTING_ROWS[2],
    UPSERT_BATCH[2],
    EXISTING_ROWS[4],
    UPSERT_BATCH[3],
]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.append(quotes(spark, *EXISTING_ROWS))
    return warehouse


def assert_table_rows(table: Table, *rows: dict) -> None:
    assert_same_rows(table.read().collect(), as_tuples(*rows))


def corrupt_partition(table: Table, partition_date: date) -> None:
    """Overwrite a date partition's files with invalid data so that reading them fails."""
    for file in map(local_path, table.read().inputFiles()):
        if file.parent.name == f"basdt={partition_date}":
            file.write_text("garbage")


def test_merge_rewrites_only_affected_partitions(spark, filled):
    files_before = files_by_partition(filled)
    assert merge_quotes(filled, quotes(spark, *UPSERT_BATCH)) == {
        QUOTE_DATE,
        NEW_DAY,
        None,
    }
    assert_table_rows(filled, *MERGED_ROWS)
    unchanged = [
        partition
        for partition, files in files_by_partition(filled).items()
        if files_before.get(partition) == files
    ]
    assert unchanged == [f"basdt={OTHER_DAY}"]


def test_merges_and_extracts_prune_unrelated_partitions(spark, filled):
    corrupt_partition(filled, OTHER_DAY)
    merge_quotes(filled, quotes(spark, *UPSERT_BATCH))
    StagedMerge(filled).run(quotes(spark, *UPSERT_BATCH))
    assert (
        len(extract_market_quotes(filled, "GROWTH", QUOTE_DATE, NEW_DAY).collect()) == 3
    )


def test_empty_batch_is_noop(spark, filled):
    files_before = files_by_partition(filled)
    merge_quotes(filled, quotes(spark))
    StagedMerge(filled).run(quotes(spark))
    assert files_by_partition(filled) == files_before


def test_failed_write_leaves_table_unchanged(spark, filled):
    failing_df = filled.read().withColumn(
        "clpr", when(isnull("basdt"), raise_error(lit("made up"))).otherwise(1)
    )
    with pytest.raises(Exception, match="made up"):
        filled.replace_partitions(failing_df)
    assert_table_rows(filled, *EXISTING_ROWS)


def test_restart_recovers_partitions_lost_during_swap(spark, filled):
    interrupted_merge = StagedMerge(filled)
    interrupted_merge.stage(quotes(spark, *UPSERT_BATCH))
    interrupted_merge.publish([NEW_DAY])
    filled.empty_partitions([QUOTE_DATE, None])
    appended_quote = make_quote(itmsnm="Gamma", basdt=NEW_DAY)
    filled.append(quotes(spark, appended_quote))

    StagedMerge(quote_table(spark, filled.name)).run(quotes(spark))
    assert_table_rows(filled, *MERGED_ROWS, appended_quote)
    assert not interrupted_merge.staging.exists()


def test_external_table_data_is_independent_of_catalog_entry(spark, workspace):
    first_table, second_table = (
        quote_table(spark, workspace.table_name(name), workspace.path("quotes"))
        for name in "ab"
    )
    first_table.append(quotes(spark, *EXISTING_ROWS))
    StagedMerge(first_table).stage(quotes(spark, *UPSERT_BATCH))
    StagedMerge(second_table).run(quotes(spark))
    assert_table_rows(second_table, *MERGED_ROWS)
    assert StagedMerge(first_table).staging.read().isEmpty()


def test_writes_match_columns_by_name_and_cluster_each_file(spark, filled):
    rows = [
        make_quote(itmsnm=name, mrktctg=market, basdt=NEW_DAY)
        for name in "cab"
        for market in "YX"
    ]
    input_df = quotes(spark, *rows)
    assert not filled.load(input_df, "empty_only")
    assert_table_rows(filled, *EXISTING_ROWS)
    assert filled.load(input_df.select(*reversed(input_df.columns)), "overwrite")
    assert_table_rows(filled, *rows)
    (file,) = filled.read().inputFiles()
    stored_rows = pq.ParquetFile(local_path(file)).read().to_pylist()
    assert [row["mrktctg"] + row["itmsnm"] for row in stored_rows] == [
        "Xa",
        "Xb",
        "Xc",
        "Ya",
        "Yb",
        "Yc",
    ]
    filled.truncate()
    assert filled.load(input_df, "empty_only")
    with pytest.raises(ValueError):
        filled.load(input_df, "upsert")


def test_detects_duplicate_keys(spark):
    require_unique_keys(quotes(spark, *EXISTING_ROWS))
    with pytest.raises(IntegrityError):
        require_unique_keys(
            quotes(spark, *EXISTING_ROWS, make_quote(itmsnm=None, basdt=None, clpr=5))
        )


def test_rollback_restores_and_removes_rows_but_preserves_later_merges(spark, filled):
    bad_quotes = [
        make_quote(clpr=1, update_ts=LATER, **key)
        for key in ({}, {"itmsnm": "Beta"}, {"basdt": NEW_DAY})
    ]
    loads_df = quotes(spark, *bad_quotes, UPSERT_BATCH[2])
    snapshot = filled.companion("snapshot")
    merge_with_snapshot(filled, loads_df, snapshot)
    corrected_quote = make_quote(itmsnm="Beta", clpr=7, update_ts=LATEST)
    merge_quotes(filled, quotes(spark, corrected_quote))

    changes_df = roll_back_loads(filled, snapshot.read(), loads_df, col("clpr") == 1)
    assert sorted((row.basdt, row.outcome) for row in changes_df.collect()) == [
        (QUOTE_DATE, "restored"),
        (NEW_DAY, "removed"),
    ]
    assert roll_back_loads(
        filled, snapshot.read(), loads_df, col("clpr") == 1
    ).isEmpty()
    assert_table_rows(
        filled,
        EXISTING_ROWS[0],
        corrected_quote,
        EXISTING_ROWS[2],
        UPSERT_BATCH[2],
        EXISTING_ROWS[4],
    )


def test_refresh_sums_replaces_only_given_partitions(spark, workspace):
    sums = sums_table(spark, workspace.table_name("sums"))
    sums.overwrite(price_sums(quotes(spark, *EXISTING_ROWS)))
    files_before = files_by_partition(sums)[f"basdt={OTHER_DAY}"]
    for _ in range(2):
        refresh_sums(sums, quotes(spark, *MERGED_ROWS), {QUOTE_DATE, NEW_DAY, None})
    expected_df = price_sums(quotes(spark, *MERGED_ROWS))
    assert_same_rows(
        sums.read().select(*expected_df.columns).collect(), expected_df.collect()
    )
    assert files_by_partition(sums)[f"basdt={OTHER_DAY}"] == files_before


def test_price_sums_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        price_sums(
            quotes(spark, make_quote(clpr=2**62), make_quote(clpr=2**62))
        ).collect()


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, filled):
    filled.append(quotes(spark, *UPSERT_BATCH, make_quote()))
    files_before = files_by_partition(filled)
    assert compact_small_files(filled, small_bytes=1) == set()
    assert [compact_small_files(filled) for _ in range(2)] == [
        {QUOTE_DATE, None},
        set(),
    ]
    assert_table_rows(filled, *EXISTING_ROWS, *UPSERT_BATCH, make_quote())
    files_after = files_by_partition(filled)
    assert [len(files) for files in files_after.values()] == [1] * 4
    assert files_after[f"basdt={OTHER_DAY}"] == files_before[f"basdt={OTHER_DAY}"]


def test_version_log_compaction_leaves_one_file_per_partition(spark, folder):
    actual = version_log_upkeep(spark, folder).toArrow()
    expected = run_sql(
        f"SELECT basdt, count(*) AS row_count FROM ({common_sql.VERSIONS}) GROUP BY basdt",
        folder,
    )
    assert_same_table(actual.select(["basdt", "row_count"]), expected)
    assert set(actual["files_before"].to_pylist()) == {1, 2} and set(
        actual["files_after"].to_pylist()
    ) == {1}


def test_files_in_large_partition_have_disjoint_key_ranges(spark, warehouse, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cluster_columns = {
        "itmsnm": col("id").cast("string"),
        "mrktctg": (col("id") % 3).cast("string"),
    }
    df = (
        quotes(spark, make_quote())
        .withColumn("id", explode(sequence(lit(1), lit(5000))))
        .withColumns(cluster_columns)
    )
    for write in (warehouse.append, lambda batch_df: merge_quotes(warehouse, batch_df)):
        write(df.drop("id"))
        cluster_key = struct("mrktctg", "itmsnm")
        file_ranges_df = (
            warehouse.read()
            .groupBy("_metadata.file_path")
            .agg(F.min(cluster_key), F.max(cluster_key))
        )
        bounds = [
            bound
            for _, *file_bounds in sorted(
                file_ranges_df.collect(), key=lambda row: row[1]
            )
            for bound in file_bounds
        ]
        assert len(bounds) >= 8 and bounds == sorted(set(bounds))


def test_only_partitions_that_pass_audit_are_published(spark, filled, workspace):
    audit_table = quote_table(spark, workspace.table_name("test"))
    files_before = files_by_partition(filled)
    borderline_quotes = [
        make_quote(basdt=NEW_DAY, trqu=-1),
        make_quote(basdt=NEW_DAY, itmsnm="Beta"),
    ]
    invalid_quotes = [
        make_quote(itmsnm=name, clpr=0, update_ts=LATER) for name in ("Alpha", "Beta")
    ]
    for _ in range(2):
        report = audit_and_publish(
            audit_table,
            filled,
            quotes(spark, *borderline_quotes, *invalid_quotes),
            Fraction(1, 2),
        ).collect()
        statuses = {row.basdt: row.status for row in report}
        assert statuses == {
            NEW_DAY: "published",
            QUOTE_DATE: "held",
            OTHER_DAY: "untouched",
            None: "untouched",
        }
    assert_table_rows(filled, *EXISTING_ROWS, *borderline_quotes)
    assert_table_rows(audit_table, *borderline_quotes, *invalid_quotes)
    assert files_before.items() <= files_by_partition(filled).items()
