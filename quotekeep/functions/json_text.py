"""Strict parsing of JSON text stored in a string column.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is
wrapped in an array and followed by its own checksum (the ``seal`` field), which the text cannot forge.
The text is valid only if that checksum is parsed as the array's second element.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from quotekeep.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SMALL_INTEGER = r"(?!-0)-?\d{1,18}+(?![\d.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}\]])"
_FIELD_WITH_FRACTION = r":\s*+(?:-0|-?(?:\d{19}|\d++[.eE]))"
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+")'
_REST_OF_STRING = f"({_STRING[1:]})"


def parse_json_struct(text: Column, fields: str) -> Column:
    """Parse text into a struct of ``fields``. Returns null unless it is a single JSON object matching that schema."""
    schema = f"values array<struct<{fields}, seal: bigint>>, misfit string"
    parsed = from_json(
        concat(lit('{"values":'), _wrap_with_checksum(text), lit("}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def verify_and_unwrap(wrapper: Column) -> Column:
        values = wrapper["values"]
        is_valid = wrapper["misfit"].isNull() & (
            get(values, 1)["seal"] == xxhash64(text)
        )
        return when(is_valid, values[0].dropFields("seal"))

    return let(parsed, verify_and_unwrap)


def parse_json_variant(text: Column) -> Column:
    """Parse text into a VARIANT. Returns null unless it is a single JSON value."""

    def verify_and_unwrap(values: Column) -> Column:
        is_valid = try_variant_get(values, "$[1].seal", "bigint") == xxhash64(text)
        return when(is_valid, try_variant_get(values, "$[0]", "variant"))

    return let(try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def mark_string_values(text: Column) -> Column:
    """Prefix every JSON string value with an apostrophe.

    For a string-typed field, Spark's parser returns any JSON value as text. With the prefix, the first
    character distinguishes an object or array from a string that only looks like one.
    """
    return regexp_replace(text, _UP_TO_STRING_VALUE + _REST_OF_STRING, "$1'$2")


def parse_marked_object(
    marked_text: Column, fields: str, unmark: bool = False
) -> Column:
    """Parse ``fields`` from a value in marked text. Returns null for non-objects. Duplicate keys are allowed."""
    text = (
        regexp_replace(marked_text, f"{_UP_TO_STRING_VALUE}'{_REST_OF_STRING}", "$1$2")
        if unmark
        else marked_text
    )
    return when(marked_text.startswith("{"), from_json(text, fields))


def quote_lossy_numbers(text: Column) -> Column:
    """Quote fractional numbers, very long integers and -0 so that parsing preserves their original text.

    Few documents have a field with such a value, so a cheap regex check skips the rewrite for the rest.
    """
    quoted_text = regexp_replace(
        text, rf'\G((?:{_STRING}|[^"\d-]++|{_SMALL_INTEGER})*+)({_NUMBER})', '$1"$2"'
    )
    return when(text.rlike(_FIELD_WITH_FRACTION), quoted_text).otherwise(text)


def _wrap_with_checksum(text: Column) -> Column:
    return concat(
        lit("["), text, lit(',{"seal":'), xxhash64(text).cast("string"), lit("}]")
    )
