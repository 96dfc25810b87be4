"""Values, CSV text and JSON answers. The damaged inputs are made up for the tests."""

import csv
import io
import re
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from quotekeep.errors import JobError
from quotekeep.functions import parsing
from quotekeep.functions.csv_text import csv_fields, split_csv_records
from quotekeep.schema import QUOTE_SCHEMA, schema_from_descriptor
from quotekeep.session import create_local_df
from quotekeep.sources import csv_files
from quotekeep.sources.csv_folders import read_csv, write_csv
from quotekeep.sources.files import read_whole_files
from quotekeep.sources.payloads import parse_payloads, explode_payload_records
from quotekeep.workspace import Workspace
from tests.building import (
    answer,
    as_tuples,
    create_df,
    make_landed_file,
    make_payload,
    make_quote,
    quotes,
    make_api_record,
)
from tests.comparing import assert_same_rows

CSV_TEXT = st.text('a, "\r\n\\#\t한\0', max_size=6)


def evaluate(spark, function, texts: list) -> list:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(function(col("text"))).collect()]


def split_csv(text):
    return transform(split_csv_records(text), csv_fields)


@pytest.mark.parametrize(
    "parser, readable, unreadable",
    [
        (
            parsing.parse_integer,
            {" 004200 ": 4200, "+7": 7, "-9223372036854775808": -(2**63)},
            [
                "12,450",
                "870.5",
                "7.",
                "-",
                "",
                "1 2",
                "7\n",
                "\t7",
                "7\x7f",
                "٧",
                "1e3",
                "9223372036854775808",
            ],
        ),
        (
            parsing.parse_decimal,
            {"-.48": -0.48, "5.": 5.0, " +2.10": 2.1},
            ["NaN", "1e5", ".", "1.5d", "1.5%", "0,75"],
        ),
        (
            parsing.parse_compact_date,
            {"20240229": date(2024, 2, 29), " 15821010 ": date(1582, 10, 10)},
            [
                "20230229",
                "20249999",
                "2024013",
                "202401011",
                "2023-11-07",
                "00000101",
                "2024011T",
                "+2024011",
            ],
        ),
        (
            parsing.parse_iso_date,
            {"2023-11-07": date(2023, 11, 7)},
            ["2023-11-7", "2023-11", "2023-11-07T00"],
        ),
        (
            parsing.parse_offset_timestamp,
            {
                "2023-11-07T09:19:57.215+09:00": datetime(
                    2023, 11, 7, 9, 19, 57, 215000
                ),
                "2023-11-06T23:00Z": datetime(2023, 11, 7, 8),
                "2023-11-07T00:00:00-0130": datetime(2023, 11, 7, 10, 30),
            },
            [
                "2023-11-07T09:19:57",
                "2023-11-07 09:19:57Z",
                "2023-11-07T25:00:00Z",
                "2023-11-07T09:00:00+30:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, parser, readable, unreadable):
    assert evaluate(spark, parser, list(readable)) == list(readable.values())
    assert set(evaluate(spark, parser, [*unreadable, None])) == {None}


def test_parse_integer_accepts_only_optionally_signed_digits(spark):
    texts = [
        "".join(chars) for chars in product(["", *" \t\0\x7f\xa0+-.,09:e"], repeat=3)
    ]
    expected = [
        int(text) if re.fullmatch(" *[+-]?[0-9]+ *", text) else None for text in texts
    ]
    assert evaluate(spark, parsing.parse_integer, texts) == expected


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.lists(CSV_TEXT, min_size=1, max_size=4), min_size=20, max_size=40))
def test_split_csv_round_trips_python_csv_writer_output(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert evaluate(spark, split_csv, [buffer.getvalue()]) == [rows]


def test_unterminated_quote_does_not_corrupt_other_lines(spark):
    text = 'a,b\n"cut\n1,""\n"x,y",5" disk\n'
    assert evaluate(spark, split_csv, [text]) == [
        [["a", "b"], ['"cut'], ["1", ""], ["x,y", '5" disk']]
    ]


def test_splits_very_long_fields_and_lines(spark):
    text = '"' + 'a""\n' * 100_000 + '"' + ",b" * 100_000
    assert evaluate(spark, split_csv, [text]) == [[['a"\n' * 100_000, *"b" * 100_000]]]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT), min_size=100, max_size=200))
def test_csv_write_read_round_trip_preserves_text(spark, rows):
    df = create_local_df(spark, rows, "itmsnm string, note string")
    folder = Workspace(spark).path("csv")
    write_csv(df, folder)
    assert_same_rows(
        read_csv(spark, folder, df.schema).collect(),
        [(a or None, b or None) for a, b in rows],
    )


def test_write_csv_overwrites_previous_output_but_not_unrelated_files(spark, tmp_path):
    df = quotes(spark, make_quote())
    folder = tmp_path / "csv"
    for _ in range(2):
        write_csv(df, str(folder))
    assert read_csv(spark, str(folder), QUOTE_SCHEMA).count() == 1
    (folder / "prices.csv").write_text("kept")
    with pytest.raises(JobError):
        write_csv(df, str(folder))
    assert (folder / "prices.csv").read_text() == "kept"


def test_timestamps_are_written_with_market_offset_and_microseconds(spark, tmp_path):
    row = make_quote(update_ts=datetime(2024, 3, 10, 2, 30, 0, 123456), fltrt=0.00001)
    write_csv(quotes(spark, row), str(tmp_path / "csv"))
    header, line = next((tmp_path / "csv").glob("*.csv")).read_text().splitlines()
    assert (
        header.endswith(",mrktTotAmt,update,modified,basDt")
        and "2024-03-10T02:30:00.123456+09:00" in line
    )
    assert read_csv(spark, str(tmp_path / "csv"), QUOTE_SCHEMA).collect() == as_tuples(
        row
    )
    parsed_df = csv_files.parse_lines_by_position(
        read_whole_files(spark, str(tmp_path)), QUOTE_SCHEMA, "**.csv"
    )
    assert csv_files.get_accepted_rows(parsed_df).collect() == as_tuples(row)


def test_read_csv_rejects_swapped_columns(spark, tmp_path):
    (tmp_path / "part.csv").write_text("mkp,clpr\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark,
            str(tmp_path),
            create_local_df(spark, [], "clpr bigint, mkp bigint").schema,
        ).collect()


def test_unquoted_json_numbers_preserve_raw_text(spark):
    body = answer(
        [make_api_record(itmsNm='1.50, \\" 2.50]', clpr="@a", fltRt="@b", vs="@c")]
    )
    body = (
        body.replace('"@a"', "1" * 45).replace('"@b"', "-1.50 ").replace('"@c"', "1e3")
    )
    row = explode_payload_records(
        parse_payloads(create_df(spark, "api_payloads", [make_payload(1, body)]))
    ).first()
    assert (row.itmsnm, row.clpr, row.fltrt, row.vs) == (
        '1.50, \\" 2.50]',
        "1" * 45,
        "-1.50",
        "1e3",
    )


@pytest.mark.parametrize(
    "body", ['{"a": NaN}', '{"a": 1,}', '{"a": "raw\nbreak"}', "{}]", "{},0]", "{} {}"]
)
def test_malformed_json_is_marked_unreadable(spark, body):
    assert (
        parse_payloads(create_df(spark, "api_payloads", [make_payload(1, body)]))
        .first()
        .status
        == "unreadable"
    )


def test_payload_with_duplicate_json_key_is_parsed(spark):
    body = answer([make_api_record()]).replace('"clpr"', '"note": 1, "note": 2, "clpr"')
    assert (
        explode_payload_records(
            parse_payloads(create_df(spark, "api_payloads", [make_payload(1, body)]))
        )
        .first()
        .clpr
        == "100"
    )


def test_descriptor_defines_load_schema(spark):
    schema = schema_from_descriptor(
        [
            {"mode": "REQUIRED", "name": "basDT", "type": "DATE"},
            {"name": "update", "type": "TIMESTAMP"},
        ]
    )
    assert schema.toDDL() == "basdt DATE NOT NULL,update_ts TIMESTAMP_NTZ"
    files_df = create_df(
        spark,
        "staged_files",
        [make_landed_file(1, "a.csv", "x,y\n2023-11-01,\n,\n2023-11-01,soon\n1\n")],
    )
    reasons = [
        row.reject_reason
        for row in csv_files.parse_lines_by_position(
            files_df, schema, "*.csv"
        ).collect()
    ]
    assert reasons == [
        None,
        "unreadable values: basdt",
        "unreadable values: update_ts",
        "1 fields instead of 2",
    ]
    with pytest.raises(ValueError, match="unsupported"):
        schema_from_descriptor([{"name": "tags", "type": "STRING", "mode": "REPEATED"}])


@pytest.mark.parametrize(
    "item",
    [make_api_record(), [7, make_api_record(), "{}", [make_api_record()], None]],
    ids=["alone", "among others"],
)
def test_irregular_payload_allows_duplicate_keys_and_preserves_raw_text(spark, item):
    body = answer(item, page_no=3).replace(
        '"clpr": "100"', '"note": 1, "note": 2, "clpr": -0'
    )
    parsed_df = parse_payloads(
        create_df(
            spark, "api_payloads", [make_payload(1, body.replace("Alpha", "'\\\": {a"))]
        )
    )
    assert parsed_df.select("status", "result_code", "page_no").first() == (
        "ok",
        "00",
        3,
    )
    assert explode_payload_records(parsed_df).select("itmsnm", "clpr").collect() == [
        ("'\": {a", "-0")
    ]
