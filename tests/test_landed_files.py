"""Tests for jobs that read files from disk: file listing, retained outputs, and accounting for every input file."""

from pathlib import Path

import pytest

from quotekeep.cli import main
from quotekeep.errors import EmptyInputError
from quotekeep.jobs.daily import run_daily
from quotekeep.jobs.extract import extract
from quotekeep.jobs.load import bulk_load
from quotekeep.jobs.rebuild import rebuild_warehouse
from quotekeep.schema import QUOTE_SCHEMA
from quotekeep.sources.csv_files import read_lines_by_position
from quotekeep.sources.payloads import read_payload_files
from tests.building import (
    RAW_HEADER,
    answer,
    files_by_partition,
    create_df,
    make_payload,
    make_quote,
    quotes,
    make_api_record,
)
from tests.test_jobs import NEXT_DAY, RAW_LINE, TRANSFORMED_LINE, read_csv_rows
from tests.test_warehouse import assert_table_rows


def land(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True)
    for name, body in files.items():
        (folder / name).write_bytes(body.encode())
    return str(folder)


def test_daily_job_overwrites_aggregates_and_rejects_per_date(
    spark, warehouse, tmp_path
):
    def run_and_read_outputs(*payloads):
        run_daily(
            create_df(spark, "api_payloads", list(payloads)), warehouse, str(tmp_path)
        )
        stages = (
            ("aggregated", "clpr"),
            ("transformed", "clpr"),
            ("refused", "payload_id"),
        )
        return [
            [row[column] for row in read_csv_rows(tmp_path / name)]
            for name, column in stages
        ]

    run_and_read_outputs(
        make_payload(1, answer([make_api_record()])), make_payload(2, None)
    )
    next_day_response = answer([make_api_record(basDt="20231102", clpr="7")])
    outputs = run_and_read_outputs(
        make_payload(3, next_day_response, request_date=NEXT_DAY),
        make_payload(4, None, request_date=NEXT_DAY),
    )
    assert outputs == [["100", "7"], ["100", "7"], ["2", "4"]]
    assert run_and_read_outputs(
        make_payload(5, answer([make_api_record(clpr="5")]))
    ) == [["5", "7"], ["5", "7"], ["4"]]


def test_extract_lists_only_input_date_partitions_and_reports_zero_byte_files(
    spark, tmp_path
):
    for day in ("20231101", "20231102"):
        responses_dir = land(
            tmp_path / "in box" / day,
            {"é 1.json": answer([make_api_record()]), "empty.json": ""},
        )
        landing = extract(
            read_payload_files(spark, responses_dir),
            str(tmp_path / "raw"),
            str(tmp_path / "refused"),
        )
    assert [Path(file).parent.name for file in landing.read(spark).inputFiles()] == [
        "request_date=2023-11-02"
    ]
    rejected_files = [
        (Path(row["file_path"]).name, row["status"])
        for row in read_csv_rows(tmp_path / "refused")
    ]
    assert rejected_files == [("empty.json", "unreadable")] * 2


def test_large_file_is_split_across_tasks_and_preserves_line_numbers(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200k")
    body = "\r\n".join(
        [
            "",
            "header",
            *(
                TRANSFORMED_LINE.replace("Beta", str(n)) + "\n"
                for n in range(1, 20_001)
            ),
        ]
    )
    lines_df = read_lines_by_position(
        spark, land(tmp_path / "in", {"large.csv": body}), QUOTE_SCHEMA
    )
    assert len(lines_df.inputFiles()) >= 8
    assert (
        lines_df.count() == lines_df.filter("line_no = int(itmsnm)").count() == 20_000
    )


def test_bulk_load_preserves_other_partitions_and_is_idempotent(
    spark, warehouse, tmp_path
):
    warehouse.append(quotes(spark, make_quote(), make_quote(basdt=NEXT_DAY)))
    next_day_files = files_by_partition(warehouse)[f"basdt={NEXT_DAY}"]
    lines = [
        "header",
        TRANSFORMED_LINE,
        '"' + TRANSFORMED_LINE,
        TRANSFORMED_LINE.replace(",100,", ",9,"),
    ]
    folder = land(
        tmp_path / "in",
        {"a.csv": "\n".join([*lines, TRANSFORMED_LINE]), "b.csv": "", "c.txt": "x\ny"},
    )
    for _ in range(2):
        file_stats = sorted(
            bulk_load(warehouse, f"{folder}/*.csv", str(tmp_path / "bad")).collect()
        )
        assert [(Path(path).name, *counts) for path, *counts in file_stats] == [
            ("a.csv", 3, 1, 2),
            ("b.csv", 0, 0, 0),
        ]
    assert_table_rows(
        warehouse, make_quote(), make_quote(itmsnm="Beta"), make_quote(basdt=NEXT_DAY)
    )
    assert files_by_partition(warehouse)[f"basdt={NEXT_DAY}"] == next_day_files
    (rejected_row,) = read_csv_rows(tmp_path / "bad")
    assert (rejected_row["line_no"], rejected_row["reject_reason"]) == (
        "2",
        "a quote is not closed",
    )
    assert (
        main(["bulk-load", warehouse.name, f"{folder}/*.none", str(tmp_path / "bad")])
        == 0
    )


def test_rebuild_accounts_for_every_file(spark, warehouse, tmp_path):
    files_without_records = {
        "zero.json": "",
        "zero.csv": "",
        "error.json": "{}",
        "narrow.csv": "basDt\n1",
        "notes.txt": "x",
    }
    with pytest.raises(EmptyInputError):
        rebuild_warehouse(
            warehouse,
            land(tmp_path / "in", files_without_records),
            str(tmp_path / "reports"),
        )
    assert not warehouse.exists() and not (tmp_path / "reports").exists()

    older_response = answer([make_api_record(clpr="999")])
    files = {
        "2023-11-01T09_00_00@1.json": older_response,
        "2023-11-02T09_00_00@2.csv": f"{RAW_HEADER}\n{RAW_LINE}\ncut",
    }
    land(tmp_path / "in" / "more", files)
    for _ in range(2):
        assert (
            main(
                [
                    "rebuild",
                    warehouse.name,
                    str(tmp_path / "in"),
                    str(tmp_path / "reports"),
                ]
            )
            == 0
        )
    assert_table_rows(warehouse, make_quote())
    reported_files = read_csv_rows(tmp_path / "reports" / "without_records")
    assert sorted(Path(row["file_path"]).name for row in reported_files) == sorted(
        files_without_records
    )
    rejected_rows = read_csv_rows(tmp_path / "reports" / "rejected")
    assert sorted(row["rejected_text"] for row in rejected_rows) == [
        "",
        "basDt\n1",
        "cut",
    ]
