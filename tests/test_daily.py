"""Tests that the daily job reads each stage once and still merges every affected date."""

from datetime import date

from quotekeep.jobs import daily
from quotekeep.sources.table import Table
from tests.building import (
    answer,
    create_df,
    make_payload,
    make_quote,
    quotes,
    make_api_record,
)
from tests.test_warehouse import OTHER_DAY, assert_table_rows


def test_reads_raw_files_and_staging_once(spark, warehouse, tmp_path, monkeypatch):
    typed_row_count = spark.sparkContext.accumulator(0)
    counts_before_write = []
    tables_read = []
    original_typed_quotes = daily.typed_quotes
    original_write_csv = daily.write_csv
    original_read = Table.read

    def count_rows(batches):
        for batch in batches:
            typed_row_count.add(len(batch))
            yield batch

    def typed_quotes_spy(*args):
        df = original_typed_quotes(*args)
        return df.mapInArrow(count_rows, df.schema)

    def write_csv_spy(*args, **kwargs):
        counts_before_write.append(typed_row_count.value)
        original_write_csv(*args, **kwargs)

    monkeypatch.setattr(daily, "typed_quotes", typed_quotes_spy)
    monkeypatch.setattr(daily, "write_csv", write_csv_spy)
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: tables_read.append(table.name) or original_read(table),
    )
    daily.run_daily(
        create_df(
            spark, "api_payloads", [make_payload(1, answer([make_api_record()] * 3))]
        ),
        warehouse,
        str(tmp_path),
    )
    assert (
        counts_before_write,
        typed_row_count.value,
        tables_read.count(warehouse.staging.name),
    ) == ([3, 3], 3, 1)


def test_preserves_existing_rows_for_edge_case_dates_and_interrupted_merge(
    spark, warehouse, tmp_path
):
    # Synthetic edge-case and unparseable dates.
    days = {"00010101": date(1, 1, 1), "15821010": date(1582, 10, 10), "x": None}
    existing_rows = [
        make_quote(itmsnm="Stored", basdt=day) for day in (*days.values(), OTHER_DAY)
    ]
    warehouse.append(quotes(spark, *existing_rows))
    warehouse.staging.append(quotes(spark, make_quote(basdt=OTHER_DAY)))

    duplicate_payload = make_payload(
        1,
        answer([make_api_record(basDt=text, itmsNm=None) for text in days]),
        request_date=None,
    )
    daily.run_daily(
        create_df(
            spark,
            "api_payloads",
            [duplicate_payload, duplicate_payload, make_payload(2, None)],
        ),
        warehouse,
        str(tmp_path),
    )
    assert_table_rows(
        warehouse,
        *existing_rows,
        make_quote(basdt=OTHER_DAY),
        *(make_quote(itmsnm=None, basdt=day) for day in days.values())
    )
    assert not warehouse.staging.exists()
