"""Generate small edge-case datasets. All data, including the malformed records, is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from quotekeep.schema import FIGURES, QUOTE_COLUMNS
from tests.building import (
    LOADED_AT,
    RAW_HEADER,
    answer,
    create_df,
    make_landed_file,
    make_payload,
    make_price_history,
    make_quote,
    raw,
    make_api_record,
    weekdays,
)

DAYS = weekdays(date(2023, 6, 26), 75)
NAMES = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "back\\slash\\",
    "#hash",
    "007",
    "null",
    "\ttab",
    "한글",
    "\U0001f600",
    "～",
    "",
    "  ",
]
INTEGERS = [
    " 7 ",
    "+7",
    "-0",
    "007",
    "7.",
    "7.0",
    "1e3",
    "1,000",
    "-",
    "",
    " ",
    "7\n",
    "\t7",
    "٧",
    "0x1F",
    "7L",
]
INTEGER_BOUNDARIES = [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "5",
]
DECIMALS = [
    "-.48",
    "5.",
    "+2.10",
    ".",
    "1e5",
    "NaN",
    "Infinity",
    "1.5d",
    "1.2.3",
    " .35",
    "-0.0",
    "1" * 30,
]
DATES = [
    "20240229",
    "20230229",
    " 20231101 ",
    "2023-11-01",
    "2023111",
    "00000101",
    "15821010",
    "99991231",
    "+2023110",
]


def write_edge_case_data(spark, folder: Path) -> None:
    history = _build_history()
    datasets = {
        "quote_history": history,
        "staged_quotes": _build_staged_quotes(history),
        "raw_quotes": _build_raw_records(history),
        "load_runs": _build_runs(),
        "api_payloads": _build_payloads(),
        "raw_files": _build_raw_files(),
        "staged_files": _build_staged_files(),
        "quote_labels": _build_labels(history),
        "staged_labels": _build_labels(_build_staged_quotes(history)),
        "run_log": [{"log_year": 2023, "num_of_rows": 5}] * 2,
        "schema_descriptors": _build_descriptors(),
        "events": _event_rows(),
    }
    for name, rows in datasets.items():
        pq.write_table(
            create_df(spark, name, rows).toArrow(), folder / f"{name}.parquet"
        )


def _build_history() -> list[dict]:
    rng = np.random.default_rng(1)
    market_returns = rng.normal(0, 0.01, len(DAYS))
    items = [
        (name, "GROWTH")
        for name in ("Café", "Café", "CAFÉ ", "\U0001f600", "～", "", "Split")
    ]
    items += [("Café", "growth"), ("Alone", ""), ("Slash", "a/b=c%20")]
    rows = []
    for seed, (name, market) in enumerate(items):
        item_history = make_price_history(
            name,
            DAYS,
            market_returns + rng.standard_t(3, len(DAYS)) * 0.01,
            market,
            seed,
        )
        rows += [
            row
            for row in item_history
            if rng.random() > 0.04 and row["basdt"] != DAYS[30]
        ]
    for row in rows:
        if row["itmsnm"] == "Split":
            row["lstgstcnt"] = (100, 200, None, 0, 399, 199, -5, 2**62)[
                DAYS.index(row["basdt"]) // 10
            ]
        if rng.random() < 0.1:
            row[FIGURES[rng.integers(10)]] = (None, 0, -3)[rng.integers(3)]
        if rng.random() < 0.05:
            row["fltrt"] = (math.nan, math.inf, -math.inf, -0.0, 5.0, -5.0)[
                rng.integers(6)
            ]
    rows += [
        make_quote(
            itmsnm="Still", basdt=day, vs=0, fltrt=0.0, mkp=0, hipr=0, lopr=0, trqu=0
        )
        for day in DAYS
    ]
    rows += [
        make_quote(itmsnm="Steady", mrktctg=market, basdt=day)
        for day in DAYS
        for market in ("GROWTH", "FLAT")
    ]
    rows += [
        make_quote(
            itmsnm="Huge", mrktctg="BIG", basdt=day, clpr=2**55 + i % 7, vs=i % 5
        )
        for i, day in enumerate(DAYS)
    ]
    rows += [
        make_quote(itmsnm=None, basdt=DAYS[9]),
        make_quote(mrktctg=None),
        make_quote(basdt=None),
        dict.fromkeys(QUOTE_COLUMNS),
    ]
    return rows + [
        make_quote(itmsnm="Sunday", basdt=date(2023, 8, 6), clpr=None, update_ts=None)
    ]


def _build_staged_quotes(history: list[dict]) -> list[dict]:
    rng, rows = np.random.default_rng(2), []
    # The last timestamp falls in the daylight saving gap of the test session's time zone.
    timestamps = [
        None,
        LOADED_AT,
        datetime(2023, 11, 4, 23, 59),
        datetime(2023, 11, 15, 12),
        datetime(2024, 3, 10, 2, 30),
    ]
    reloaded_rows = [row for row in history if row["basdt"] in (None, *DAYS[-7:])]
    for row in reloaded_rows + [make_quote(itmsnm=name) for name in NAMES]:
        for _ in range(rng.integers(4)):
            overrides = (
                {},
                {},
                {"clpr": None},
                {"vs": 50_000},
                {"fltrt": math.nan},
                {"modified": LOADED_AT},
            )
            version = (
                row
                | overrides[rng.integers(6)]
                | {"update_ts": timestamps[rng.integers(5)]}
            )
            rows += [
                version | {"batch_id": int(rng.integers(5))}
                for _ in range(rng.integers(1, 3))
            ]
    hot_key_rows = [
        make_quote(clpr=i // 3, update_ts=LOADED_AT + timedelta(minutes=i % 40))
        for i in range(90)
    ]
    single_version_rows = [
        make_quote(basdt=date(2023, 11, 3), update_ts=timestamps[2]),
        make_quote(basdt=date(1500, 2, 28)),
    ]
    null_rows = [
        dict.fromkeys(QUOTE_COLUMNS),
        dict.fromkeys(QUOTE_COLUMNS) | {"update_ts": LOADED_AT},
    ]
    return rows + [
        row | {"batch_id": 2**62 + i % 3}
        for i, row in enumerate(hot_key_rows + single_version_rows + null_rows)
    ]


def _build_runs() -> list[dict]:
    runs = [
        (
            1,
            date(2023, 9, 14),
            1,
            "daily",
            "add_log",
            datetime(2023, 12, 31, 23, 59, 59),
        ),
        (2, date(2023, 9, 14), 2, "backfill", "add_log", datetime(2024, 1, 1)),
        (3, date(2023, 9, 14), 3, "Backfill", "ADD_LOG", datetime(2024, 1, 1)),
        (4, date(2023, 9, 15), 1, "backfill", "add_log", LOADED_AT),
        (5, date(2023, 9, 14), 1, "daily", None, LOADED_AT),
    ]
    return [
        dict(
            zip(
                ("run_id", "run_date", "attempt", "run_kind", "run_mode", "started_at"),
                run,
            )
        )
        for run in runs
    ]


def _build_raw_records(history: list[dict]) -> list[dict]:
    overrides = [
        {"itmsnm": name, "srtncd": f"n{i}"} for i, name in enumerate([*NAMES, None])
    ]
    overrides += [{"mrktctg": market} for market in ("", " ", None, "growth")]
    overrides += [{"clpr": text} for text in INTEGERS] + [
        {"vs": text} for text in INTEGER_BOUNDARIES
    ]
    overrides += [{"fltrt": text} for text in DECIMALS] + [
        {"basdt": text} for text in [*DATES, None, ""]
    ]
    overrides += [
        {"srtncd": code}
        for code in (None, "", "123", "\U0001f600", "～", "2023-11-01T09:00:00")
    ]
    overrides += [
        {"srtncd": f"c{(i + 1) // 2 * 37 % 41:02}", "itmsnm": f"link {i // 2}"}
        for i in range(70)
    ]
    overrides += [{"srtncd": "Alpha", "itmsnm": "000123"}]
    overrides += [
        {"srtncd": "back", "itmsnm": name, "basdt": f"2023120{i + 1}"}
        for i, name in enumerate("XXYXZ")
    ]
    rows = [
        raw((1, 2, 3, 99)[i % 4], **override) for i, override in enumerate(overrides)
    ]
    for i, row in enumerate(row for row in history if row["basdt"] == DAYS[9]):
        string_fields = {
            name: None if row[name] is None else str(row[name])
            for name in ("itmsnm", "mrktctg", *FIGURES)
        }
        rows.append(
            raw(1, **string_fields, basdt=f"{DAYS[9]:%Y%m%d}")
            | ({"mkp": "1"} if i % 3 == 0 else {})
        )
    return rows + rows[:9]


def _build_payloads() -> list[dict]:
    valid = answer([make_api_record()])
    bodies = [
        answer([make_api_record(itmsNm=name) for name in NAMES], indent=2),
        answer(
            [
                make_api_record(itmsNm=f"n{i}", clpr=text)
                for i, text in enumerate(INTEGERS)
            ],
            ensure_ascii=False,
        ),
        answer([make_api_record(basDt=text) for text in DATES]),
        answer(
            make_api_record(
                itmsNm="lone",
                basDt=20231101,
                clpr=12,
                fltRt=-0.48,
                trPrc=12345678901234567,
                extra=[1.5],
            )
        ),
        answer(
            [
                1,
                None,
                "text",
                [make_api_record()],
                {},
                make_api_record(itmsNm="1.5, among", fltRt=12345678.5, vs=None),
            ]
        ),
        answer([{"basdt": "20231101", "ITMSNM": "wrong case"}]),
        *(
            answer(item, total=0)
            for item in ([], None, "", 5, json.dumps([make_api_record()]))
        ),
        *(
            answer([make_api_record()], page_no, total)
            for page_no, total in (("1", 1), (1.5, 1), (1, None), (2, 2))
        ),
        '{"response": {"header": {"resultCode": 22}, "body": {"items": "", "pageNo": 1, "totalCount": 0}}}',
        '{"response": {"header": {"resultCode": "99"}}}',
        '{"response": {"body": []}}',
        '{"response": "busy"}',
        f" \n{valid}\n",
        *(
            valid[:-1],
            valid + "}",
            valid + valid,
            f"{valid},{valid}",
            valid + " x",
            f"[{valid}]",
            valid.replace('"', "'"),
        ),
        *(None, "", "{}", "null", "12.5", "<html>", '{"a": 01.5}', "{1.5: 2}"),
    ]
    rows = [make_payload(i, body, fetch_id=i // 2) for i, body in enumerate(bodies)]
    return rows + [
        make_payload(
            99, valid, fetch_id=0, fetched_at=datetime(2024, 3, 10, 2, 30, 0, 123456)
        )
    ]


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _build_raw_files() -> list[dict]:
    def make_line(**overrides) -> str:
        return ",".join(
            _quote_csv_field(text) if name in overrides else text
            for name, text in make_api_record(**overrides).items()
        )

    lines = [make_line(itmsNm=name) for name in NAMES] + [
        make_line(clpr=text) for text in INTEGERS
    ]
    lines += [make_line(basDt=text) for text in DATES] + [
        make_line(fltRt=text) for text in DECIMALS
    ]
    bodies = [
        "\n".join([RAW_HEADER, *lines]),
        "﻿\r\n"
        + "\r\n\r\n".join(
            [RAW_HEADER.upper(), make_line(mrktTotAmt="1"), make_line(), make_line()]
        )
        + "\r\n",
        "\n".join(
            ",".join(reversed(text.split(","))) for text in (RAW_HEADER, make_line())
        ),
        "\n".join([RAW_HEADER, make_line() + ",", "1,2", " ", '""', "," * 13]),
        "\n".join(
            [
                RAW_HEADER.replace("srtnCd", '"lot,Size"') + ",CLPR,x,x,",
                make_line() + ",5,,,",
            ]
        ),
        "\n".join([RAW_HEADER.replace("clpr", " clpr"), make_line()]),
        *(RAW_HEADER, "", "\n\r\n", "﻿"),
    ]
    files = [
        make_landed_file(i, f"landing/{i}.csv", body) for i, body in enumerate(bodies)
    ]
    return files + [
        make_landed_file(50 + i, path, bodies[0])
        for i, path in enumerate(("a.csv.tmp", "a.CSV", "acsv"))
    ]


def _build_staged_files() -> list[dict]:
    def make_line(
        name="Alpha",
        close="1",
        update_ts="2023-11-07T09:19:57.215+09:00",
        modified='""',
        day="2023-11-06",
    ):
        return f"{_quote_csv_field(name)},GROWTH,{_quote_csv_field(close)},1,.5,1,1,1,1,1,1,1,{update_ts},{modified},{day}"

    timestamps = [
        "2023-11-07T00:19:57Z",
        " 2023-11-06T19:19:57.123456-05:00 ",
        "2023-11-07T09:19:57",
        "soon",
        "",
    ]
    timestamps += ["2023-02-30T09:00:00Z", "2024-03-10T02:30:00+09:00"]
    lines = [make_line(name) for name in NAMES] + [
        make_line(close=text) for text in INTEGERS
    ]
    lines += [make_line(update_ts=text) for text in timestamps] + [
        make_line(modified=text) for text in timestamps
    ]
    lines += [
        make_line(day=text)
        for text in ("", "2023-02-30", "2023-1-6", "20231106", " 2023-11-06 ")
    ]
    body = "\n".join(
        ["any,header", *lines, "", make_line() + ",", "," * 14, make_line()[:30]]
    )
    paths = [
        "transformed/1/a.csv",
        "transformed/1/.b.csv",
        "transformed/1/x/a.csv",
        "transformed/a.csv",
    ]
    paths += ["x/transformed/1/a.csv", "transformed/1/a.csv.crc"]
    return [make_landed_file(i, path, body) for i, path in enumerate(paths)] + [
        make_landed_file(9, "transformed/2/e.csv", "")
    ]


def _build_labels(history: list[dict]) -> list[dict]:
    valid_key_rows = [
        row
        for row in history
        if None not in (row["itmsnm"], row["mrktctg"], row["basdt"])
    ]
    labels = [
        row | {"is_anomaly": abs(row["vs"] or 0) > 25_000}
        for row in valid_key_rows[::2]
    ]
    labels += [
        row | {"is_anomaly": is_anomaly}
        for row in valid_key_rows[:20]
        for is_anomaly in (None, True)
    ]
    return [
        row | {"label_id": i}
        for i, row in enumerate(
            labels + [make_quote(itmsnm="Unknown", is_anomaly=True)]
        )
    ]


def _build_descriptors() -> list[dict]:
    field_types = (
        "STRING",
        "INTEGER",
        "FLOAT",
        "DATE",
        "TIMESTAMP",
        "integer",
        "BOOLEAN",
        None,
    )
    field_names = (
        "BASDT",
        "srtnCd",
        "clpr",
        "vs",
        "fltRt",
        "run_id",
        "absent",
        "",
        None,
    )
    fields = [
        {"mode": "REQUIRED", "name": name, "type": field_type}
        for name in field_names
        for field_type in field_types
    ]
    bodies = [
        json.dumps(fields),
        json.dumps([{"name": "absent", "type": "DATE"}]),
        json.dumps(fields[0]),
    ]
    bodies += ["[]", "[1]", "not json", '[{"name": "clpr"}']
    return [{"descriptor_name": f"d{i}", "body": body} for i, body in enumerate(bodies)]


def _event_rows() -> list[dict]:
    odd_day_ts = datetime(2024, 1, 1, 23, 59)
    even_day_ts = datetime(2024, 1, 2)
    month_end_ts = datetime(2024, 1, 31)
    events = [
        (1, odd_day_ts, 1, "view", 1.0, "a"),
        (2, even_day_ts, 1, "view", 1.0, "a"),
        (3, None, 2, "view", None, None),
        (4, month_end_ts, None, None, 1.0, "～"),
        (4, month_end_ts, None, None, 1.0, "\U0001f600"),
        (5, even_day_ts, None, None, math.nan, "b"),
        (6, None, 1, "view", 9.0, "c"),
    ]
    return [
        dict(zip(("event_id", "ts", "user_id", "event_type", "value", "props"), event))
        for event in events
    ]
