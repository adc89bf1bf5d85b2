"""Expressions for splitting text into lines and fields, and for strict numeric parsing.

Unparseable text returns null instead of raising, whether or not ANSI mode is enabled.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array, left, length, lit, rtrim, split, when

from placemill.functions.columns import ColumnOrName, as_column
from placemill.functions.validity import is_finite

# Spark's casts alone would also accept ' 12' as an integer, and 'NaN' or '1d' as a double.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split a line into fields without quote handling or trimming. Drop trailing empty fields."""
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    line, pattern = as_column(line), re.escape(sep)
    trimmed = rtrim(line, lit(sep))
    return (
        # Trimming costs as much as splitting, so only the few lines that need it are trimmed.
        when((line != "") & ~line.endswith(sep), split(line, pattern))
        .when(trimmed != "", split(trimmed, pattern))
        .otherwise(_empty_string_array())
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split file contents into lines on LF, CRLF or CR.

    A trailing line terminator is optional and adds no empty line. Empty text gives an empty array.
    """
    text = as_column(text)
    terminator_length = (
        when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )
    lines = split(left(text, length(text) - terminator_length), r"\r\n?|\n")
    return when(text != "", lines).otherwise(_empty_string_array())


def parse_integer(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse an optional sign and ASCII digits as ``sql_type``. Whitespace or overflow give null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def _empty_string_array() -> Column:
    return array().cast("array<string>")
