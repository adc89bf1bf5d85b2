"""Logarithmic bucketing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, lit, ln, log10, log1p, signum

from placemill.functions.columns import ColumnOrName, as_column

DEFAULT_BASE = 10.0
DEFAULT_STEPS = 10


def base_or_default(base: float | None) -> float:
    """Return ``base``, or 10 if it is None or at most 1."""
    return float(base) if base is not None and base > 1 else DEFAULT_BASE


def log_exponent(value: ColumnOrName, base: float | None = None) -> Column:
    """Return ``1 + floor(ln value / ln base)``, or null for non-positive values.

    The division deliberately uses doubles because existing reports depend on how exact powers are
    rounded: in base 10 the quotient for 1000 is just below 3, so 100 and 1000 share a bucket.
    """
    return 1 + floor(ln(as_column(value)) / ln(lit(base_or_default(base))))


def bucket_label(exponent: ColumnOrName, base: float | None = None) -> Column:
    """Return ``floor(base ** exponent)``. With a small base, buckets can share a label."""
    return floor(F.pow(lit(base_or_default(base)), as_column(exponent)))


def log_bucket(value: ColumnOrName, base: float | None = None) -> Column:
    """Return the upper bound of a positive value's bucket, e.g. 100 for 99 in base 10."""
    return bucket_label(log_exponent(value, base), base)


def log_bin(value: ColumnOrName, steps: int = DEFAULT_STEPS) -> Column:
    """Return the bin index ``floor(log10(value) * steps)``, or null for non-positive values.

    ``steps`` is the number of bins per power of ten.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, not {steps}")
    return floor(log10(as_column(value)) * steps).cast("int")


def bin_lower_bound(bin_index: ColumnOrName, steps: int = DEFAULT_STEPS) -> Column:
    """Return the lower bound of a :func:`log_bin` bin, rounded down to an integer."""
    return floor(F.pow(lit(10.0), as_column(bin_index) / float(steps)))


def decade(value: ColumnOrName) -> Column:
    """Return ``floor(log10 value)`` computed with doubles, or null for non-positive values."""
    return log_bin(value, steps=1)


def integer_log10(value: ColumnOrName) -> Column:
    """Return the digit count of a positive integer minus one.

    Unlike :func:`decade`, this is exact across the full 64-bit range.
    """
    return length(as_column(value).cast("string")) - 1


def magnitude_cell(value: ColumnOrName, resolution: int) -> Column:
    """Map any finite double to a log-scale cell index that is monotonically non-decreasing.

    Cells have a relative width of ``1 / resolution``. There are at most ``1420 * resolution``, so
    grouping by cell has bounded cardinality without scanning the data first.
    """
    value = as_column(value)
    return floor(signum(value) * log1p(F.abs(value)) * resolution)
