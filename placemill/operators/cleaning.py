"""Row filters, projections and set operations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct

from placemill.functions.validity import finite_or_null, is_valid


def filter_valid(
    df: DataFrame, value: str, rule: str = "positive", name: str | None = None
) -> DataFrame:
    """Keep rows whose ``value`` passes ``rule``, optionally also requiring a value in ``name``."""
    return df.filter(is_valid(value, rule, name))


def clean_records(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Select ``columns`` and ``value`` from rows with a value of at least 1, keeping duplicates."""
    return filter_valid(df, value).select(*columns, value)


def with_row_sum(
    df: DataFrame, columns: Sequence[str], name: str = "column_sum"
) -> DataFrame:
    """Add the sum of ``columns`` as doubles, evaluated left to right. Non-finite sums are null."""
    total = reduce(add, [col(column).cast("double") for column in columns])
    return df.withColumn(name, finite_or_null(total))


def distinct_rows(
    df: DataFrame, columns: Sequence[str], count: str | None = None
) -> DataFrame:
    """Return the distinct values of ``columns``, with row counts in column ``count`` if given."""
    if count is None:
        return df.select(*columns).distinct()
    return df.groupBy(*columns).agg(F.count("*").alias(count))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the largest ``value``.

    Returns ``row_id``, ``value`` and the key's row count as ``n_copies``. Nulls sort lowest, and
    ties go to the smallest integer id. This uses an aggregate rather than a window so that heavily
    duplicated keys are combined before the shuffle. It sorts by ``keys``, which is fastest with the
    highest-cardinality key first.
    """
    max_row = F.max(struct(col(value), bitwise_not(row_id).alias("reversed_id")))
    return (
        df.groupBy(*keys)
        .agg(max_row.alias("_best"), F.count("*").alias("n_copies"))
        .select(
            bitwise_not("_best.reversed_id").alias(row_id),
            col("_best")[value].alias(value),
            "n_copies",
        )
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag: str = "side") -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates.

    A leading ``tag`` column holds the name of each row's source.
    """
    tagged_dfs = [df.select(lit(name).alias(tag), "*") for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, tagged_dfs)
