"""Aggregate expressions shared by several reports. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    count_if,
    lit,
    shiftright,
    stddev_pop,
    var_pop,
    when,
)

from placemill.functions.columns import ColumnOrName, as_column
from placemill.functions.validity import has_name, is_valid

_CHUNK_BITS = 21


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum 64-bit integers into a decimal, avoiding 64-bit overflow.

    Each value is split into three 21-bit chunks that are summed separately. This is safe for up to
    2**42 rows per group and several times cheaper per row than summing decimals.
    """
    value = as_column(value).cast("bigint")
    radix = 1 << _CHUNK_BITS
    low = F.sum(value.bitwiseAND(radix - 1))
    middle = F.sum(shiftright(value, _CHUNK_BITS).bitwiseAND(radix - 1))
    high = F.sum(shiftright(value, 2 * _CHUNK_BITS)).cast("decimal(20,0)")
    return (high * radix + middle) * radix + low


def integer_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer part of ``dividend / divisor`` without casting to double."""
    return call_function("div", as_column(dividend), as_column(divisor))


def standard_deviation(value: ColumnOrName) -> Column:
    """Return the population standard deviation, which is exactly 0 if all values are equal.

    ``stddev_pop`` alone leaves floating-point error in that case when it merges partial aggregates.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))


def population_metrics(value: ColumnOrName) -> list[Column]:
    """Return the count (``nb_pop``) and sum (``total_pop``) of the values that are at least 1."""
    valid_value = when(is_valid(value, "positive"), as_column(value))
    return [
        count(valid_value).alias("nb_pop"),
        sum_or_zero(valid_value).alias("total_pop"),
    ]


def quality_metrics(name: ColumnOrName, value: ColumnOrName) -> list[Column]:
    """Return the count of named rows (``nb_cities``) and :func:`population_metrics` of all rows."""
    return [count_if(has_name(name)).alias("nb_cities"), *population_metrics(value)]


def summary_columns(value: ColumnOrName) -> list[Column]:
    """Return the count, min, max, sum, mean and population variance of the non-null values."""
    return [
        count(value).alias("n"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("sum_value"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    ]
