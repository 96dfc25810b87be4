"""Building small inputs. All names, figures and documents here are made up for the tests."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from quotekeep.schema import QUOTE_SCHEMA, SOURCE_FIELDS
from quotekeep.session import create_local_df
from quotekeep.sources.datasets import SCHEMAS

QUOTE_DATE = date(2023, 11, 1)
LOADED_AT = datetime(2023, 11, 2, 9)
RAW_HEADER = ",".join(SOURCE_FIELDS)


def make_quote(**overrides) -> dict:
    """Build a warehouse quote row."""
    price_fields = {
        "clpr": 100,
        "vs": 1,
        "fltrt": 1.01,
        "mkp": 99,
        "hipr": 101,
        "lopr": 98,
        "trqu": 10,
    }
    size_fields = {"trprc": 1000, "lstgstcnt": 50, "mrkttotamt": 5000}
    time_fields = {"update_ts": LOADED_AT, "modified": None, "basdt": QUOTE_DATE}
    return (
        {"itmsnm": "Alpha", "mrktctg": "GROWTH"}
        | price_fields
        | size_fields
        | time_fields
        | overrides
    )


def make_api_record(**overrides) -> dict:
    """Build a record in the format returned by the quote API."""
    values = "20231101,000123,Alpha,GROWTH,100,1,1.01,99,101,98,10,1000,50,5000".split(
        ","
    )
    return dict(zip(SOURCE_FIELDS, values)) | overrides


def raw(run_id: int = 1, **overrides) -> dict:
    """Build a row of the ``raw_quotes`` dataset."""
    return (
        {"run_id": run_id}
        | {name.lower(): value for name, value in make_api_record().items()}
        | overrides
    )


def answer(item, page_no=1, total=1, **json_kwargs) -> str:
    """Build a JSON API response body with ``item`` as its records."""
    body = {
        "numOfRows": 10,
        "pageNo": page_no,
        "totalCount": total,
        "items": {"item": item},
    }
    return json.dumps(
        {"response": {"header": {"resultCode": "00"}, "body": body}}, **json_kwargs
    )


def make_payload(payload_id: int, body: str | None, **overrides) -> dict:
    metadata = {
        "payload_id": payload_id,
        "fetch_id": payload_id,
        "request_date": QUOTE_DATE,
        "fetched_at": LOADED_AT,
    }
    return metadata | {"body": body} | overrides


def make_landed_file(file_id: int, path: str, body: str) -> dict:
    return {"file_id": file_id, "file_path": path, "landed_at": LOADED_AT, "body": body}


def create_df(spark, dataset: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` using the schema of ``dataset``."""
    columns = create_local_df(spark, [], SCHEMAS[dataset]).columns
    return create_local_df(
        spark, [tuple(row[name] for name in columns) for row in rows], SCHEMAS[dataset]
    )


def quotes(spark, *rows: dict):
    return create_df(spark, "quote_history", list(rows))


def as_tuples(*rows: dict) -> list[tuple]:
    return [tuple(row[name] for name in QUOTE_SCHEMA.names) for row in rows]


def weekdays(start_date: date, count: int) -> list[date]:
    days = (start_date + timedelta(days=offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count]


def make_price_history(
    name: str, days: list[date], returns, market: str = "GROWTH", seed: int = 0
) -> list[dict]:
    """Generate one item's quotes with approximately the given returns, and random price ranges and volumes."""
    rng = np.random.default_rng(seed)
    close = 1_000_000
    rows = []
    shares = int(10 ** rng.uniform(4, 8))
    for day, daily_return in zip(days, returns):
        change = round(close * daily_return)
        close += change
        volume = int(shares * rng.lognormal(-4, 0.5)) + 1
        half_range = int(close * rng.uniform(0.002, 0.03))
        price_fields = {
            "clpr": close,
            "vs": change,
            "mkp": close,
            "hipr": close + half_range,
            "lopr": close - half_range,
        }
        size_fields = {
            "trqu": volume,
            "trprc": volume * close,
            "lstgstcnt": shares,
            "mrkttotamt": shares * close,
        }
        change_pct = round(100 * float(daily_return), 2)
        rows.append(
            make_quote(
                itmsnm=name,
                mrktctg=market,
                basdt=day,
                fltrt=change_pct,
                **price_fields,
                **size_fields,
            )
        )
    return rows


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def files_by_partition(table) -> dict[str, set[str]]:
    """Return a table's data file names, grouped by partition directory name."""
    partition_files = {}
    for file in map(local_path, table.read().inputFiles()):
        partition_files.setdefault(file.parent.name, set()).add(file.name)
    return partition_files
