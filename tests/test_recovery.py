"""Crash recovery tests: after any interrupted write, the next writer must not lose rows or restore deleted ones."""

from contextlib import contextmanager

import pytest
from pyspark.sql.functions import lit

from quotekeep.jobs.load import reload_warehouse
from quotekeep.sources.table import Table
from quotekeep.warehouse.quotes import merge_quotes, quote_table
from quotekeep.warehouse.rollback import merge_with_snapshot, roll_back_loads
from quotekeep.warehouse.staging import StagedMerge
from quotekeep.warehouse.upkeep import compact_small_files
from tests.building import QUOTE_DATE, create_df, make_quote, quotes
from tests.test_warehouse import LATER, NEW_DAY, EXISTING_ROWS, assert_table_rows

BAD_QUOTE = make_quote(itmsnm="Faulty", clpr=1, update_ts=LATER)
UNRELATED_QUOTE = make_quote(basdt=NEW_DAY)


@pytest.fixture
def filled(spark, warehouse):
    warehouse.append(quotes(spark, *EXISTING_ROWS))
    return warehouse


@pytest.fixture
def dying_in_the_swap(monkeypatch):
    """Return a context manager that fails the first partition swap after deleting old files, before adding new ones."""

    def empty_partition_and_fail(self, df, **options):
        self.empty_partitions([QUOTE_DATE])
        raise RuntimeError("a failure made up for the test")

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made up"
        ):
            patch.setattr(Table, "replace_partitions", empty_partition_and_fail)
            yield

    return inject_failure


def test_retried_merge_of_new_partition_can_be_rolled_back(spark, filled):
    loads_df = quotes(spark, BAD_QUOTE | {"basdt": NEW_DAY})
    snapshot = filled.companion("snapshot")
    for _ in range(2):
        merge_with_snapshot(filled, loads_df, snapshot)
    assert (
        roll_back_loads(filled, snapshot.read(), loads_df, lit(True)).first().outcome
        == "removed"
    )
    assert_table_rows(filled, *EXISTING_ROWS)


def test_interrupted_merge_does_not_restore_rolled_back_row(spark, filled):
    loads_df = quotes(spark, BAD_QUOTE)
    snapshot = filled.companion("snapshot")
    pending_quote = make_quote(itmsnm="Pending")
    merge_with_snapshot(filled, loads_df, snapshot)
    StagedMerge(filled).stage(quotes(spark, pending_quote))
    roll_back_loads(filled, snapshot.read(), loads_df, lit(True))
    merge_quotes(filled, quotes(spark, UNRELATED_QUOTE))
    assert_table_rows(filled, *EXISTING_ROWS, pending_quote, UNRELATED_QUOTE)


@pytest.mark.parametrize("stopped", ["merge", "tidy"])
def test_recovery_does_not_restore_overwritten_rows(
    spark, filled, dying_in_the_swap, stopped
):
    filled.append(quotes(spark, BAD_QUOTE))
    with dying_in_the_swap():
        (
            merge_quotes(filled, quotes(spark, BAD_QUOTE))
            if stopped == "merge"
            else compact_small_files(filled)
        )
    filled.load(quotes(spark, EXISTING_ROWS[2]), "overwrite")
    merge_quotes(filled, quotes(spark, UNRELATED_QUOTE))
    assert_table_rows(filled, EXISTING_ROWS[2], UNRELATED_QUOTE)


def test_next_merge_completes_interrupted_reload(
    spark, filled, workspace, dying_in_the_swap
):
    with dying_in_the_swap():
        reload_warehouse(
            filled, create_df(spark, "staged_files", []), workspace.path("rejected")
        )
    merge_quotes(filled, quotes(spark, UNRELATED_QUOTE))
    assert_table_rows(filled, *EXISTING_ROWS, UNRELATED_QUOTE)


def test_log_keeps_all_rows_when_compaction_fails_and_another_session_appends(
    spark, workspace, dying_in_the_swap
):
    first_table, second_table = (
        quote_table(spark, workspace.table_name(name), workspace.path("log"))
        for name in "ab"
    )
    for _ in range(2):
        first_table.append(quotes(spark, *EXISTING_ROWS))
    with dying_in_the_swap():
        compact_small_files(first_table)
    for _ in range(2):
        second_table.append(quotes(spark, make_quote()))
    assert_table_rows(
        second_table, *EXISTING_ROWS, *EXISTING_ROWS, make_quote(), make_quote()
    )


def test_next_merge_completes_interrupted_rollback(spark, filled, dying_in_the_swap):
    loads_df = quotes(spark, BAD_QUOTE)
    snapshot = filled.companion("snapshot")
    merge_with_snapshot(filled, loads_df, snapshot)
    with dying_in_the_swap():
        roll_back_loads(filled, snapshot.read(), loads_df, lit(True))
    merge_quotes(filled, quotes(spark, make_quote(itmsnm="Next")))
    assert_table_rows(filled, *EXISTING_ROWS, make_quote(itmsnm="Next"))


def test_table_is_not_empty_when_its_only_partition_is_staged(
    spark, warehouse, dying_in_the_swap
):
    warehouse.append(quotes(spark, make_quote()))
    with dying_in_the_swap():
        merge_quotes(warehouse, quotes(spark, make_quote()))
    assert not warehouse.load(quotes(spark, UNRELATED_QUOTE), "empty_only")
