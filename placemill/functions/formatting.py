"""Expressions for formatting values as delimited text fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    replace,
    right,
    rint,
    when,
)

from placemill.functions.columns import ColumnOrName, as_column
from placemill.functions.validity import is_finite

# Below this limit, the integer part of a double fits in a bigint.
_INT64_LIMIT = 2.0**63


def join_fields(columns: Sequence[ColumnOrName], seps: str | Sequence[str]) -> Column:
    """Concatenate columns with one separator, or one per adjacent pair. Nulls become ``''``."""
    separators = [seps] * (len(columns) - 1) if isinstance(seps, str) else list(seps)
    if len(separators) != len(columns) - 1:
        raise ValueError(f"{len(columns)} fields need {len(columns) - 1} separators")
    fields = [coalesce(as_column(column).cast("string"), lit("")) for column in columns]
    parts = fields[:1]
    for sep, field in zip(separators, fields[1:]):
        parts += [lit(sep), field]
    return concat(*parts)


def sanitize_field(text: ColumnOrName, sep: str) -> Column:
    """Replace each separator, CR and LF with a space so that the text remains a single field."""
    field = as_column(text)
    for delimiter in (sep, "\r", "\n"):
        field = replace(field, lit(delimiter), lit(" "))
    return field


def format_fixed_decimals(value: ColumnOrName, places: int) -> Column:
    """Format a double with exactly ``places`` decimals, no exponent and no negative zero.

    NaN and infinite values return null. Values within the bigint range use integer arithmetic,
    which is much faster than ``format_string``.
    """
    if not 1 <= places <= 15:
        raise ValueError(f"places must be from 1 to 15, not {places}")
    value, scale = as_column(value), 10**places
    abs_value = F.abs(value)
    int_part = floor(abs_value)
    frac_part = rint((abs_value - int_part) * scale).cast("bigint")
    fast_path = concat(
        when((value < 0) & (int_part + frac_part > 0), "-").otherwise(""),
        (int_part + (frac_part == scale).cast("int")).cast("string"),
        lit("."),
        right((frac_part + scale).cast("string"), lit(places)),
    )
    return when(abs_value < _INT64_LIMIT, fast_path).when(
        is_finite(value), format_string(f"%.{places}f", value)
    )
