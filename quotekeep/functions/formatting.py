"""Format typed values as strings that round-trip through the parsers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

# Enough decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def format_plain_number(number: Column) -> Column:
    """Format a double without scientific notation, omitting the decimal point for whole numbers."""
    return call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))


def format_without_exponent(number: Column) -> Column:
    """Format a double with Spark's faster string cast, falling back to plain notation to avoid an exponent."""
    text = number.cast("string")
    return when(text.contains("E"), format_plain_number(number)).otherwise(text)
