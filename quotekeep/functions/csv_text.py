"""Parse CSV text stored in a string column.

Spark's CSV source applies one header to all files and does not expose a line's field count. Each
landed file has its own header, so the files are parsed with these expressions instead.

A field counts as quoted only if its closing quote ends the field. A line truncated inside quotes
therefore corrupts only that line, not the rest of the file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED_FIELD}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = f"{_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, including the header. Quoted line breaks are preserved."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    return array_remove(regexp_extract_all(without_bom, lit(_RECORD), 0), "")


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    delimited = concat(lit(","), record)
    raw_fields = regexp_extract_all(
        delimited, lit(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"), 1
    )
    plain_fields = split(record, ",", -1)
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        plain_fields
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return true if the line contains an unterminated quoted field."""
    return line.rlike(rf'^(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+(?!{_QUOTED_FIELD})"')


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD}\z"), unquoted
    ).otherwise(field)
