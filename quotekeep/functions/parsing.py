"""Parse strings into typed values. Surrounding spaces are allowed; malformed input becomes null.

A plain cast is too lenient for a warehouse: it accepts ``NaN``, ``1e5``, ``5d`` and ``2024-1``.
Each parser therefore validates the format first and relies on the cast only for range checks.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    ltrim,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from quotekeep.functions.clock import to_market_time

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_DATETIME = rf"{_ISO_DATE}T\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *{pattern} *\z")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer.

    Most values are integers, and the cast validates their digits several times faster than a regex.
    Only the first and last characters need checking, since the cast would strip control characters there.
    Words and fractional numbers are also filtered out first, because failed casts are slow.
    """
    has_valid_start = ltrim(text).between("+", ":")
    ends_in_digit = lit(string.digits).contains(rtrim(text).substr(-1, 1))
    return when(
        has_valid_start & ends_in_digit & ~text.contains("."), text.try_cast("bigint")
    )


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point, such as ``-.48``, into a double."""
    pattern = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
    return when(_matches_pattern(text, pattern), text.try_cast("double"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyyMMdd format."""
    digits = trim(text)
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(_matches_pattern(text, rf"{_YEAR}\d{{4}}"), iso_date.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_matches_pattern(text, _ISO_DATE), text.try_cast("date"))


def parse_offset_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset or ``Z`` and convert it to market time."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    instant = with_seconds.try_cast("timestamp_ltz")
    return when(
        _matches_pattern(text, _ISO_DATETIME + _UTC_OFFSET), to_market_time(instant)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp into market time. Values without an offset are treated as market time."""
    local_time = text.try_cast("timestamp_ntz")
    return when(_matches_pattern(text, _ISO_DATETIME), local_time).otherwise(
        parse_offset_timestamp(text)
    )
