"""Exact descriptive statistics."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    ln,
    log10,
    struct,
    try_divide,
    when,
)

from placemill.functions.aggregates import (
    standard_deviation,
    summary_columns,
    integer_quotient,
)
from placemill.functions.buckets import decade
from placemill.functions.columns import double_array
from placemill.functions.validity import finite_or_null, is_valid
from placemill.operators.cleaning import filter_valid
from placemill.operators.numbering import cumulative_sums
from placemill.operators.small_tables import skew_safe_join

# Sums use a lookup table up to this rank; above it, the series are accurate to double precision.
_TABULATED_RANKS = 256


def count_rows(df: DataFrame) -> DataFrame:
    """Return the row count as ``n`` in a lazily evaluated single-row DataFrame."""
    return df.agg(count("*").alias("n"))


def summary_stats(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """Compute count, min, max, sum, mean and population variance, excluding the -1 sentinel."""
    return filter_valid(df, value, "not_sentinel", name).agg(*summary_columns(value))


def decade_stats(df: DataFrame, value: str) -> DataFrame:
    """Compute :func:`summary_stats` per power of ten, excluding negatives. Zeros get a null ``decade``."""
    return (
        df.filter(col(value) >= 0)
        .groupBy(decade(value).alias("decade"))
        .agg(struct(*summary_columns(value)).alias("stats"))
        .select("decade", _decade_lower_bound().alias("lower_bound"), "stats.*")
    )


def sectioned_stats(df: DataFrame, value: str, name: str) -> DataFrame:
    """Compute :func:`summary_stats` and :func:`decade_stats` in one scan, labelled by ``section``."""
    sections = array(
        when(is_valid(value, "not_sentinel", name), "summary"),
        when(col(value) >= 0, "decade"),
    )
    # A null-valued placeholder ensures that the summary row exists even when no input qualifies.
    placeholder = df.sparkSession.range(1).select(lit("summary").alias("section"))
    is_decade_section = col("section") == "decade"
    return (
        df.select(value, explode(sections).alias("section"))
        .filter(col("section").isNotNull())
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("section", when(is_decade_section, decade(value)).alias("decade"))
        .agg(struct(*summary_columns(value)).alias("stats"))
        .withColumn("lower_bound", when(is_decade_section, _decade_lower_bound()))
        .select("section", "decade", "lower_bound", "stats.*")
    )


def column_summary(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Summarize each column's finite values in a single scan, with one row per ``column_name``."""
    summaries = [
        struct(lit(name).alias("column_name"), *summary_columns(name))
        for name in columns
    ]
    return (
        df.select(
            *[finite_or_null(column).alias(name) for name, column in columns.items()]
        )
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def rollup_totals(
    df: DataFrame, value: str, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Compute count, total, min, max and integer average for every prefix of ``keys``.

    ``levels`` names the rollup levels, from the full key to the grand total. The input is
    pre-aggregated by key, so the rollup doesn't replicate input rows for each level.
    """
    level_index = bit_count(grouping_id())
    return (
        df.groupBy(*keys)
        .agg(*summary_columns(value))
        .rollup(*keys)
        .agg(
            get(lit(list(levels)), level_index).alias("level"),
            F.sum("n").alias("n"),
            F.sum("sum_value").alias("total_pop"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .select("level", *keys, "n", "total_pop", "min_value", "max_value")
        .withColumn("avg_value", integer_quotient("total_pop", "n"))
    )


def find_log_outliers(
    df: DataFrame, value: str, by: Sequence[str], limit: float = 3.0
) -> DataFrame:
    """Return rows whose per-group z-score ``z`` of ``log10 value`` exceeds ``limit`` in magnitude.

    Values below 1 are excluded, and a group with zero variance has no outliers.
    """
    valid_df = filter_valid(df, value)
    log_value = log10(value)
    group_stats = (
        valid_df.groupBy(*by)
        .agg(
            avg(log_value).alias("_mean"),
            standard_deviation(log_value).alias("_spread"),
        )
        .filter(col("_spread") > 0)
    )
    z_score = try_divide(log_value - col("_mean"), col("_spread"))
    return (
        skew_safe_join(valid_df, group_stats, by)
        .select(*df.columns, z_score.alias("z"))
        .filter(F.abs("z") > limit)
    )


def exact_percentiles(
    df: DataFrame, value: str, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's ``n`` and, per percent P, the value ``pP`` at rank ``ceil(P * n / 100)``.

    Spark's exact percentile holds all of a group's values in one task. This instead counts the rows
    per distinct value of an integer column and takes a distributed cumulative sum of the counts.
    """
    non_null_df = df.filter(col(value).isNotNull()).withColumnRenamed(value, "_value")

    def percentile(percent: int) -> Column:
        meets_threshold = col("running_n") * 100 >= col("total_n") * percent
        return F.min(when(meets_threshold, col("_value"))).alias(f"p{percent}")

    return (
        cumulative_sums(non_null_df, "_value", {"n": lit(1)}, by)
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), *[percentile(percent) for percent in percents])
    )


def fit_rank_size(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Fit ``ln value = intercept + slope * ln rank`` per group by least squares, and report ``r2``.

    A group needs at least three positive integers, two of them distinct. Only distinct values are
    sorted: ties occupy a run of consecutive ranks, over which ``ln rank`` sums in closed form.
    """
    valid_df = filter_valid(df, value).withColumnRenamed(value, "_value")
    runs = cumulative_sums(valid_df, "_value", {"n": lit(1), "y": ln("_value")}, by)
    n, total_n = col("n"), col("total_n")
    n_larger = total_n - col("running_n")
    mean_x = _sum_of_logs(total_n) / total_n
    mean_y = col("total_y") / total_n
    centered_x_sum = _sum_of_logs(n_larger + n) - _sum_of_logs(n_larger) - n * mean_x
    centered_y = ln("_value") - mean_y
    sums = (
        runs.select(
            *by,
            "n",
            "y",
            (centered_x_sum * centered_y).alias("xy"),
            (n * centered_y * centered_y).alias("yy"),
        )
        .groupBy(*by)
        .agg(
            count("*").alias("runs"),
            *[F.sum(c).alias(c) for c in ("n", "y", "xy", "yy")],
        )
        .filter((n >= 3) & (col("runs") >= 2))
        .withColumn("x", _sum_of_logs(n))
    )
    slope = col("xy") / (_sum_of_squared_logs(n) - col("x") * col("x") / n)
    return sums.withColumn("slope", slope).select(
        *by,
        "n",
        "slope",
        ((col("y") - col("slope") * col("x")) / n).alias("intercept"),
        try_divide(col("slope") * col("xy"), col("yy")).alias("r2"),
    )


def _decade_lower_bound() -> Column:
    return coalesce(F.pow(lit(10.0), "decade"), lit(0.0))


def _sum_of_logs(n: Column) -> Column:
    """Return the sum of ``ln r`` for r from 1 to n."""

    def series(x: Column, log_x: Column) -> Column:
        return (x + 0.5) * log_x - x + 1 / (12 * x) - 1 / (360 * x * x * x)

    return _sum_over_ranks(n, math.log, series)


def _sum_of_squared_logs(n: Column) -> Column:
    """Return the sum of ``(ln r) ** 2`` for r from 1 to n."""

    def series(x: Column, log_x: Column) -> Column:
        leading_terms = (x + 0.5) * log_x * log_x - 2 * x * (log_x - 1)
        return leading_terms + log_x / (6 * x) - (2 * log_x - 3) / (360 * x * x * x)

    return _sum_over_ranks(n, lambda rank: math.log(rank) ** 2, series)


def _sum_over_ranks(
    n: Column, term: Callable[[int], float], series: Callable[[Column, Column], Column]
) -> Column:
    """Look up the partial sum for small n, or else use the Euler-Maclaurin series in x and ``ln x``."""
    partial_sums = [0.0, *accumulate(map(term, range(1, _TABULATED_RANKS + 1)))]
    x = n.cast("double")
    cutoff = lit(float(_TABULATED_RANKS))
    return when(
        n <= _TABULATED_RANKS, get(double_array(partial_sums), n.cast("int"))
    ).otherwise(series(x, ln(x)) + (partial_sums[-1] - series(cutoff, ln(cutoff))))
