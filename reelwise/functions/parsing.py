"""Strict parsing of numeric strings. Malformed values return null instead of raising an error.

A plain cast is too lenient for file or user input: it accepts signs, padding, exponents and NaN.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, when


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse ASCII digits that fit in a signed 64-bit integer."""
    return _cast_if_matches(text, "[0-9]+", "bigint")


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double."""
    return _cast_if_matches(text, r"[0-9]+(?:\.[0-9]+)?", "double")


def parse_epoch_seconds(text: Column) -> Column:
    """Parse one to ten ASCII digits as epoch seconds."""
    return _cast_if_matches(text, "[0-9]{1,10}", "bigint")


def parse_leading_year(text: Column) -> Column:
    """Parse the leading four digits as a year, so a year range yields its start year."""
    return regexp_substr(text, lit(r"\A[0-9]{4}")).cast("int")
