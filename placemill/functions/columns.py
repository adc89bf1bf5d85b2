"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    split,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing a Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return greatest(least(as_column(value), lit(high)), lit(low))


def is_first_row_in_partition() -> Column:
    """Return true for the first row of each partition.

    The lower 33 bits of ``monotonically_increasing_id`` hold the row index within the partition.
    """
    return monotonically_increasing_id() % (1 << 33) == 0


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal.

    The values are passed as one string that the optimizer constant-folds into a single literal.
    ``F.lit(list)`` would cost a JVM call and a plan node for every element.
    """
    text = ",".join(repr(float(value)) for value in values)
    return (split(lit(text), ",") if text else array()).cast("array<double>")
