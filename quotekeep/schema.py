"""Quote column definitions and schema descriptors (lists of ``{mode, name, type}`` entries)."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

MARKET_TIME_ZONE = "Asia/Seoul"

# Field names as returned by the quote API. Column names are their lowercase equivalents.
SOURCE_FIGURES = (
    "clpr",  # close
    "vs",  # change from the previous close
    "fltRt",  # percent change from the previous close
    "mkp",  # open
    "hipr",  # high
    "lopr",  # low
    "trqu",  # volume
    "trPrc",  # traded value
    "lstgStCnt",  # listed shares
    "mrktTotAmt",  # market capitalization
)
SOURCE_FIELDS = (
    "basDt",  # trading date
    "srtnCd",  # item code
    "itmsNm",  # item name
    "mrktCtg",  # market
    *SOURCE_FIGURES,
)

RAW_COLUMNS = tuple(field.lower() for field in SOURCE_FIELDS)
FIGURES = tuple(field.lower() for field in SOURCE_FIGURES)
PRICES = ("clpr", "mkp", "hipr", "lopr")
ITEM = ("itmsnm", "mrktctg")
KEY = ("basdt", *ITEM)

DESCRIPTOR_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "TIMESTAMP": TimestampNTZType(),
    "DATE": DateType(),
}

Descriptor = Iterable[Mapping[str, str]]


def column_name(field: str) -> str:
    """Map a header or descriptor field to its column name. ``update`` is renamed because it is a SQL keyword."""
    name = field.lower()
    return "update_ts" if name == "update" else name


def schema_from_descriptor(descriptor: Descriptor) -> StructType:
    """Convert a descriptor to a Spark schema. Entries without a mode are nullable."""
    schema = StructType()
    for entry in descriptor:
        mode = entry.get("mode", "NULLABLE")
        if entry.get("type") not in DESCRIPTOR_TYPES or mode not in (
            "NULLABLE",
            "REQUIRED",
        ):
            raise ValueError(f"unsupported descriptor entry: {dict(entry)}")
        schema.add(
            column_name(entry["name"]),
            DESCRIPTOR_TYPES[entry["type"]],
            mode == "NULLABLE",
        )
    return schema


WAREHOUSE_DESCRIPTOR = tuple(
    {"mode": "NULLABLE", "name": name, "type": type_name}
    for name, type_name in (
        ("itmsNm", "STRING"),
        ("mrktCtg", "STRING"),
        *(
            (field, "FLOAT" if field == "fltRt" else "INTEGER")
            for field in SOURCE_FIGURES
        ),
        ("update", "TIMESTAMP"),
        ("modified", "TIMESTAMP"),
        ("basDt", "DATE"),
    )
)
QUOTE_SCHEMA = schema_from_descriptor(WAREHOUSE_DESCRIPTOR)
QUOTE_COLUMNS = tuple(QUOTE_SCHEMA.names)
