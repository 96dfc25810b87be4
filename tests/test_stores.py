"""Tests that folders of many small files are listed and read on executors, matching Spark's built-in reader."""

import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, md5, unix_micros

from quotekeep.errors import EmptyInputError
from quotekeep.jobs.rebuild import rebuild_warehouse
from quotekeep.sources import csv_files, stores
from quotekeep.sources.files import list_file_paths_df, list_files, read_whole_files
from tests.building import RAW_HEADER, answer, make_quote, make_api_record
from tests.test_jobs import RAW_LINE, read_csv_rows
from tests.test_landed_files import land
from tests.test_warehouse import assert_table_rows

# Synthetic files with unusual names and invalid bytes.
FILE_TREE = {
    "a.csv": b"\xef\xbb\xbfa\r\n",
    "zero.csv": b"",
    "not packed.gz": b"\xff\x00\xfe",
    "1/é 100%25 #?+&=@;,[x]{y} 　.csv": b"b",
    "1/deep/er/c.json": b"c" * (5 << 20),
    "2/d.csv": b"d",
    "_day=3/e.csv": b"e",
    "_temporary/f.csv": b"f",
    "_SUCCESS": b"",
    "2/.g.csv": b"g",
    "2/h.csv._COPYING_": b"h",
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tree") / "in box"
    for name, content in FILE_TREE.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def test_rebuild_does_not_collect_listing_or_launch_task_per_file(
    spark, warehouse, tmp_path, monkeypatch
):
    for day in range(1, 5):
        bodies = {
            f"2023-11-0{day}@{n}.json": answer([make_api_record(itmsNm=f"{day} {n}")])
            for n in range(500)
        }
        land(tmp_path / "in" / str(day), bodies | {"zero.csv": ""})
    df_class = type(spark.range(0))
    collected_paths = []
    original_input_files = df_class.inputFiles
    monkeypatch.setattr(
        df_class,
        "inputFiles",
        lambda df: collected_paths.extend(paths := original_input_files(df)) or paths,
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    rebuild_warehouse(warehouse, str(tmp_path / "in"), str(tmp_path / "reports"))

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage)
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert not collected_paths
    assert warehouse.read().count() == 2000
    report_rows = read_csv_rows(tmp_path / "reports" / "without_records")
    assert [Path(row["file_path"]).name for row in report_rows] == ["zero.csv"] * 4


def test_rebuild_lists_folder_once_and_reports_why_files_have_no_records(
    warehouse, tmp_path, monkeypatch
):
    # Synthetic files with malformed or duplicate content.
    files_without_records = {
        "zero.json": ("", "unreadable"),
        "error.json": ("{}", "no_body"),
        "closed.json": (answer([]), "empty"),
        "nulls.json": (answer([None]), "empty"),
        "zero.csv": ("", "no usable line"),
        "header.csv": (RAW_HEADER, "no usable line"),
        "cut.csv": (f"{RAW_HEADER}\ncut", "no usable line"),
        "notes.txt": ("x", "no usable line"),
    }
    files_with_records = {
        "blank.json": answer([{}]),
        "twice.csv": f"{RAW_HEADER}\n{RAW_LINE}\ncut\n{RAW_LINE}",
    }
    folder = land(
        tmp_path / "in",
        {name: body for name, (body, _) in files_without_records.items()}
        | files_with_records,
    )
    listing_spy = Mock(wraps=stores._starting_points)
    monkeypatch.setattr(stores, "_starting_points", listing_spy)

    rebuild_warehouse(warehouse, folder, str(tmp_path / "reports"))

    report_rows = read_csv_rows(tmp_path / "reports" / "without_records")
    expected_reasons = sorted(
        (name, reason) for name, (_, reason) in files_without_records.items()
    )
    assert (
        sorted((Path(row["file_path"]).name, row["status"]) for row in report_rows)
        == expected_reasons
    )
    assert_table_rows(
        warehouse, make_quote(update_ts=None), dict.fromkeys(make_quote())
    )
    assert listing_spy.call_count == 1


@pytest.mark.parametrize("name", ["", "none"])
def test_rebuild_rejects_empty_or_missing_folder(warehouse, tmp_path, name):
    with pytest.raises(EmptyInputError, match="nothing has landed"):
        rebuild_warehouse(warehouse, str(tmp_path / name), str(tmp_path / "reports"))


def test_read_whole_files_does_not_reshuffle_listing(spark, tmp_path, capsys):
    read_whole_files(
        spark, land(tmp_path / "in", {"a.csv": "a", "b.csv": "b"})
    ).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "pattern", ["", "a.csv", "*.csv", "*/?.csv", "{1,1/deep,2/d.csv}", "[!2]/*", "none"]
)
def test_file_listing_matches_spark(spark, tree, pattern):
    paths = [
        row.file_path
        for row in list_file_paths_df(spark, f"{tree}/{pattern}").collect()
    ]
    assert sorted(paths) == sorted(list_files(spark, f"{tree}/{pattern}"))
    assert paths or pattern == "none"


def test_file_contents_and_modification_times_match_spark(spark, tree):
    binary_df = spark.read.format("binaryFile").load(
        str(tree), recursiveFileLookup=True
    )
    expected = binary_df.select(
        "_metadata.file_path", md5("content"), unix_micros("modificationTime")
    ).collect()
    files_df = read_whole_files(spark, os.path.relpath(tree))
    actual = files_df.select(
        "file_path", md5("body"), unix_micros("modified_at"), col("body") == ""
    ).collect()
    assert sorted(row[:3] for row in actual if not row[3]) == sorted(
        map(tuple, expected)
    )
    assert [
        (Path(path).name, mtime) for path, _, mtime, is_empty in actual if is_empty
    ] == [("zero.csv", None)]


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    files_df = read_whole_files(
        spark,
        land(tmp_path / "in", {"a.csv": f"{RAW_HEADER}\n{RAW_LINE}", "b.csv.tmp": "x"}),
    )
    (tmp_path / "in" / "b.csv.tmp").unlink()
    assert csv_files.parse_lines_by_header(files_df).count() == 1


def test_missing_path_raises_but_empty_folder_does_not(spark, tmp_path):
    assert read_whole_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_whole_files(spark, str(tmp_path / "none"))


def test_reads_filesystem_accessible_only_through_spark(spark, tmp_path):
    folder = land(tmp_path / "in", {"a.csv": "a", "zero.csv": ""})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounted.link./in", f"file://{folder}"
    )
    actual = (
        read_whole_files(spark, "viewfs://mounted/in")
        .select("file_path", "body")
        .collect()
    )
    assert sorted(actual) == [
        ("viewfs://mounted/in/a.csv", "a"),
        ("viewfs://mounted/in/zero.csv", ""),
    ]
    assert list_file_paths_df(spark, "viewfs://mounted/in").count() == 2
