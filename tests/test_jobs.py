"""Tests for batch job validation, side outputs and reruns, and for the CLI."""

import csv
import json
from datetime import date, datetime
from pathlib import Path

import pytest

from quotekeep.cli import main
from quotekeep.errors import EmptyInputError
from quotekeep.jobs import load, run_log, runs
from quotekeep.jobs.daily import run_daily
from quotekeep.jobs.extract import extract
from quotekeep.jobs.intake import ingest_records
from quotekeep.jobs.transform import TransformJob
from quotekeep.schema import WAREHOUSE_DESCRIPTOR
from quotekeep.sources.table import Table
from quotekeep.warehouse.staging import StagedMerge
from tests.building import (
    QUOTE_DATE,
    LOADED_AT,
    RAW_HEADER,
    answer,
    as_tuples,
    files_by_partition,
    create_df,
    make_landed_file,
    make_payload,
    make_quote,
    quotes,
    raw,
    make_api_record,
)
from tests.comparing import assert_same_rows

NEXT_DAY = date(2023, 11, 2)
RAW_LINE = ",".join(make_api_record().values())
TRANSFORMED_LINE = 'Beta,GROWTH,100,1,1.01,99,101,98,10,1000,50,5000,2023-11-02T00:00:00Z,"",2023-11-01'


def read_csv_rows(folder: Path) -> list[dict]:
    files = sorted(folder.rglob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def make_fetch_run(run_id: int, run_date: date = QUOTE_DATE) -> dict:
    return dict(
        run_id=run_id,
        run_date=run_date,
        attempt=1,
        run_kind="daily",
        run_mode=None,
        started_at=LOADED_AT,
    )


def test_jobs_without_input_fail_before_writing(spark, warehouse, tmp_path):
    with pytest.raises(EmptyInputError, match="empty.*unreadable"):
        run_daily(
            create_df(
                spark,
                "api_payloads",
                [make_payload(1, answer([])), make_payload(2, None)],
            ),
            warehouse,
            str(tmp_path),
        )
    with pytest.raises(EmptyInputError):
        TransformJob(str(tmp_path)).run_on_files(
            create_df(
                spark, "raw_files", [make_landed_file(1, "a.csv", f"{RAW_HEADER}\n1")]
            )
        )
    with pytest.raises(EmptyInputError):
        records_df = create_df(spark, "raw_quotes", [raw(2)])
        runs_df = create_df(spark, "load_runs", [make_fetch_run(1)])
        runs.run_day(warehouse, records_df, runs_df, "20231101")
    assert not list(tmp_path.iterdir()) and not warehouse.exists()


def test_extract_reports_rejected_payloads_and_overwrites_only_input_dates(
    spark, tmp_path
):
    output_dirs = str(tmp_path / "raw"), str(tmp_path / "refused")
    valid_payloads = [
        make_payload(1, answer([make_api_record()])),
        make_payload(2, answer(make_api_record(clpr="2")), request_date=NEXT_DAY),
    ]
    extract(
        create_df(
            spark, "api_payloads", [*valid_payloads, make_payload(3, "<fault/>")]
        ),
        *output_dirs,
    )
    assert [
        (row["payload_id"], row["status"])
        for row in read_csv_rows(tmp_path / "refused")
    ] == [("3", "unreadable")]

    landing = extract(
        create_df(
            spark,
            "api_payloads",
            [make_payload(4, answer([make_api_record(clpr="4")]))],
        ),
        *output_dirs,
    )
    assert read_csv_rows(tmp_path / "raw") == [
        make_api_record(clpr="4"),
        make_api_record(clpr="2"),
    ]
    assert [row.clpr for row in landing.read(spark).collect()] == ["4"]


def test_daily_job_is_idempotent(spark, warehouse, tmp_path):
    payloads_df = create_df(
        spark,
        "api_payloads",
        [make_payload(1, answer([make_api_record(), make_api_record(itmsNm="Beta")]))],
    )
    for _ in range(2):
        run_daily(payloads_df, warehouse, str(tmp_path))
        assert_same_rows(
            warehouse.read().collect(),
            as_tuples(make_quote(), make_quote(itmsnm="Beta")),
        )
    assert [
        (row["mrktCtg"], row["clpr"]) for row in read_csv_rows(tmp_path / "aggregated")
    ] == [("GROWTH", "200")]
    assert not StagedMerge(warehouse).staging.exists()


def test_transform_writes_rejected_lines(spark, tmp_path):
    files = [
        make_landed_file(1, "a.csv", f"{RAW_HEADER}\n{RAW_LINE}\n1,2"),
        make_landed_file(2, "b.csv", RAW_HEADER[6:]),
    ]
    assert (
        TransformJob(str(tmp_path / "files")).run_on_files(
            create_df(spark, "raw_files", files), LOADED_AT
        )
        == 1
    )
    assert sorted(
        tuple(row.values()) for row in read_csv_rows(tmp_path / "files" / "rejected")
    ) == [
        ("a.csv", "2", "2 fields instead of 14", "1,2"),
        ("b.csv", "1", "missing columns: basdt", RAW_HEADER[6:]),
    ]
    assert not (tmp_path / "logfiles").exists()


def test_load_overwrites_stale_staging_and_writes_rejected_lines(
    spark, workspace, tmp_path
):
    staging = Table(spark, workspace.table_name("staging"))
    staging.append(quotes(spark, make_quote(itmsnm="Leftover")))
    files_df = create_df(
        spark,
        "staged_files",
        [
            make_landed_file(
                1, "transformed/1/a.csv", f"header\n{TRANSFORMED_LINE}\ncut"
            )
        ],
    )
    load.load_to_staging(staging, quotes(spark, make_quote()), files_df, str(tmp_path))
    assert_same_rows(
        staging.read().collect(), as_tuples(make_quote(), make_quote(itmsnm="Beta"))
    )
    assert [
        (row["file_path"], row["rejected_text"]) for row in read_csv_rows(tmp_path)
    ] == [("transformed/1/a.csv", "cut")]


def test_reload_deduplicates_and_recovers_from_interrupted_reload(
    spark, warehouse, tmp_path
):
    warehouse.append(quotes(spark, make_quote(), make_quote(clpr=1)))
    warehouse.staging.append(quotes(spark, make_quote(basdt=NEXT_DAY)))
    load.reload_warehouse(
        warehouse, create_df(spark, "staged_files", []), str(tmp_path)
    )
    assert_same_rows(
        warehouse.read().collect(), as_tuples(make_quote(), make_quote(basdt=NEXT_DAY))
    )


def test_catch_up_records_each_run_once(spark, warehouse):
    ledger = warehouse.companion("ledger")
    records_df = create_df(
        spark,
        "raw_quotes",
        [raw(1), raw(1), raw(3, basdt="20231102"), raw(9, itmsnm="Unknown")],
    )
    backlog = [make_fetch_run(1), make_fetch_run(2), make_fetch_run(3, NEXT_DAY)]
    assert (
        runs.catch_up(
            warehouse, ledger, records_df, create_df(spark, "load_runs", backlog[:2])
        )
        == 2
    )
    initial_files = files_by_partition(warehouse)
    assert [
        runs.catch_up(
            warehouse, ledger, records_df, create_df(spark, "load_runs", backlog)
        )
        for _ in range(2)
    ] == [1, 0]

    assert initial_files.items() <= files_by_partition(warehouse).items()
    assert_same_rows(
        warehouse.read().collect(), as_tuples(make_quote(), make_quote(basdt=NEXT_DAY))
    )
    assert sorted(ledger.read().collect()) == [
        (1, QUOTE_DATE, 2, "merged"),
        (2, QUOTE_DATE, 0, "failed"),
        (3, NEXT_DAY, 1, "merged"),
    ]


@pytest.mark.parametrize("options", [{}, {"replays": 1}])
def test_backfill_handles_duplicate_and_null_run_ids_and_malformed_records(
    spark, warehouse, options
):
    later_ts = datetime(2023, 11, 3)
    fetch_runs = [
        make_fetch_run(1),
        make_fetch_run(1) | {"started_at": later_ts},
        make_fetch_run(2),
        make_fetch_run(None),
    ]
    runs_df = create_df(spark, "load_runs", fetch_runs)
    no_input_outcomes_df = runs.backfill(
        warehouse, create_df(spark, "raw_quotes", []), runs_df, **options
    )
    assert {row.status for row in no_input_outcomes_df.collect()} == {
        "failed"
    } and not warehouse.exists()

    warehouse.append(
        quotes(spark, make_quote(basdt=NEXT_DAY), make_quote(basdt=NEXT_DAY, clpr=1))
    )
    # The malformed values are synthetic.
    records = [
        raw(1),
        raw(1),
        raw(1, basdt="x", itmsnm="", clpr="-"),
        raw(None, basdt="20231102", itmsnm="Stray"),
    ]
    outcomes_df = runs.backfill(
        warehouse,
        create_df(spark, "raw_quotes", [*records, raw(9, itmsnm="B")]),
        runs_df,
        **options,
    )
    failed_runs = [(2, QUOTE_DATE, 0, "failed"), (None, QUOTE_DATE, 0, "failed")]
    assert_same_rows(
        outcomes_df.collect(), [(1, QUOTE_DATE, 3, "merged")] * 2 + failed_runs
    )
    malformed_quote = make_quote(basdt=None, itmsnm=None, clpr=None, update_ts=later_ts)
    assert_same_rows(
        warehouse.read().collect(),
        as_tuples(
            make_quote(update_ts=later_ts), malformed_quote, make_quote(basdt=NEXT_DAY)
        ),
    )


def test_ingest_casts_valid_records_and_quarantines_invalid_ones(spark, warehouse):
    quarantine = warehouse.companion("quarantine")
    ingest_records(
        create_df(
            spark, "raw_quotes", [raw(clpr=" 07 ", vs=""), raw(basdt="x", trqu="-")]
        ),
        warehouse,
        quarantine,
    )
    assert warehouse.read().select("basdt", "srtncd", "clpr", "vs").collect() == [
        (QUOTE_DATE, "000123", 7, None)
    ]
    assert quarantine.read().select("trqu", "bad_fields").collect() == [
        ("-", "basdt,trqu")
    ]


def test_transform_command_logs_one_row_per_run_with_every_reader(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "raw.csv").write_text(
        "\n".join([RAW_HEADER, RAW_LINE, RAW_LINE.replace("GROWTH", "VENTURE")])
    )
    command = [
        "transform",
        str(folder),
        "raw.csv",
        "rows",
        "sums",
        "--mode",
        "add_log",
        "--load-time",
        str(LOADED_AT),
    ]
    for reader in ("checked", "uniform", "inferred"):
        assert main([*command, "--reader", reader]) == 0
        rows = TransformJob(str(folder), "rows").read_transformed(spark).collect()
        assert_same_rows(rows, as_tuples(make_quote(), make_quote(mrktctg="VENTURE")))
        expected_sums = [
            "20231101",
            "100",
            "99",
            "101",
            "98",
            "2023-11-02T09:00:00.000000+09:00",
            "",
        ]
        assert [list(row.values()) for row in read_csv_rows(folder / "sums")] == [
            expected_sums,
            expected_sums,
        ]
    assert (
        run_log.read_log(spark, str(tmp_path / "logfiles")).collect() == [(2023, 2)] * 3
    )
    assert (tmp_path / "logfiles" / "log_year=2023").is_dir()


def test_schema_inference_nulls_only_the_fractional_value_in_an_integer_column(
    spark, tmp_path
):
    (tmp_path / "raw.csv").write_text(
        "\n".join([RAW_HEADER, RAW_LINE, RAW_LINE.replace(",100,", ",870.5,")])
    )
    assert (
        main(f"transform {tmp_path} raw.csv rows sums --reader inferred".split()) == 0
    )
    assert {
        row.clpr
        for row in TransformJob(str(tmp_path), "rows").read_transformed(spark).collect()
    } == {100, None}


def test_loaded_table_can_be_compacted_and_queried_in_place(
    spark, warehouse, tmp_path, monkeypatch
):
    quotes(spark, make_quote(trqu=-1)).write.parquet(str(tmp_path / "quotes"))
    monkeypatch.chdir(tmp_path)
    location = "--location quote_history.parquet"
    command = f"load {warehouse.name} {tmp_path}/quotes {location}".split()
    assert [
        main(command),
        main(command),
        main([*command, "--write-mode", "append"]),
    ] == [0, 1, 0]
    assert main(f"tidy {warehouse.name} {location}".split()) == 0
    assert len(warehouse.read().inputFiles()) == 1
    assert (
        main(
            f"query quote_rule_violations {tmp_path} --output {tmp_path}/found".split()
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "found")).collect()
        == [(QUOTE_DATE, "Alpha", "GROWTH", "negative_volume")] * 2
    )


def test_commands_run_end_to_end_from_api_responses_to_warehouse(
    spark, warehouse, tmp_path
):
    (tmp_path / "answers" / "20231101").mkdir(parents=True)
    (tmp_path / "answers" / "20231101" / "page-1.json").write_text(
        answer([make_api_record()], indent=2)
    )
    (tmp_path / "schema.json").write_text(json.dumps(WAREHOUSE_DESCRIPTOR))
    for command in (
        f"extract {tmp_path}/answers {tmp_path}/raw {tmp_path}/refused",
        f"transform {tmp_path} raw rows sums --load-time {LOADED_AT.isoformat()}",
        f"reload {warehouse.name} {tmp_path}/rows {tmp_path}/bad --descriptor {tmp_path}/schema.json",
    ):
        assert main(command.split()) == 0
    assert warehouse.read().collect() == as_tuples(make_quote())
    assert (
        main(f"daily {warehouse.name} {tmp_path}/answers {tmp_path}/daily".split()) == 0
    )
    assert [row.update_ts > LOADED_AT for row in warehouse.read().collect()] == [True]


def test_commands_run_against_a_data_folder(spark, warehouse, awkward_folder, tmp_path):
    assert main(["run-day", warehouse.name, awkward_folder, "20230915"]) == 1
    quotes(spark, make_quote(itmsnm="Arrived")).write.parquet(str(tmp_path / "inbox"))
    for command in (
        f"backfill {warehouse.name} {awkward_folder} 20230914 20230915",
        f"catch-up {warehouse.name} {awkward_folder}",
        f"follow {warehouse.name} {tmp_path}/inbox {tmp_path}/progress",
        f"merge {warehouse.name} {tmp_path}/inbox",
        f"query run_row_count_gate {awkward_folder} --output {tmp_path}/gate",
    ):
        assert main(command.split()) == 0
    assert {"Alpha", "Arrived"} <= {row.itmsnm for row in warehouse.read().collect()}
    assert spark.read.parquet(str(tmp_path / "gate")).count() == 5
