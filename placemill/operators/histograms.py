"""Logarithmic histograms.

Each is a single aggregation with a map-side combine, so only one row per task and bucket is
shuffled, regardless of skew. Those that use no window functions also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from placemill.functions import buckets
from placemill.functions.aggregates import exact_sum, integer_quotient
from placemill.functions.buckets import DEFAULT_STEPS
from placemill.operators.cleaning import filter_valid, tagged_union


def with_log_bucket(
    df: DataFrame, value: str, base: float | None = None, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Add each row's ``bucket``, ``bin``, ``bin_lower_bound`` and ``decade``.

    All four are null unless the value is positive, except that zero has the lower bound 0.
    """
    return df.withColumns(
        {
            "bucket": buckets.log_bucket(value, base),
            "bin": buckets.log_bin(value, steps),
            "bin_lower_bound": when(col(value) == 0, 0).otherwise(
                buckets.bin_lower_bound(buckets.log_bin(value, steps), steps)
            ),
            "decade": buckets.decade(value),
        }
    )


def log_histogram(df: DataFrame, value: str, base: float | None = None) -> DataFrame:
    """Return the count ``n`` of values >= 1 per ``bucket``. Empty buckets are omitted."""
    return log_histogram_stats(df, value, base).select("bucket", "n")


def log_histogram_stats(
    df: DataFrame, value: str, base: float | None = None
) -> DataFrame:
    """Return the count, integer average, maximum and minimum of integers >= 1 per ``bucket``."""
    return (
        filter_valid(df, value)
        .groupBy(buckets.log_bucket(value, base).alias("bucket"))
        .agg(*_summary_aggregates(value))
        .select("bucket", *_summary_output_columns())
    )


def histogram_base_sweep(
    df: DataFrame, value: str, bases: Sequence[float]
) -> DataFrame:
    """Compute :func:`log_histogram_stats` for several bases in one scan, with ``base`` as a string.

    Rows are first pre-aggregated by their combination of buckets across all bases, so only these
    partial aggregates are exploded per base.
    """
    bases = list(dict.fromkeys(buckets.base_or_default(base) for base in bases))
    exponents = [
        buckets.log_exponent(value, base).alias(f"_{i}") for i, base in enumerate(bases)
    ]
    labels = [
        struct(
            lit(repr(base).removesuffix(".0")).alias("base"),
            buckets.bucket_label(f"_{i}", base).alias("bucket"),
        )
        for i, base in enumerate(bases)
    ]
    partial_summaries = (
        filter_valid(df, value).groupBy(*exponents).agg(*_summary_aggregates(value))
    )
    merged = merge_summaries(
        partial_summaries.select("*", inline(array(*labels))), ["base", "bucket"]
    )
    return merged.select("base", "bucket", *_summary_output_columns())


def subdecade_histogram(
    df: DataFrame, value: str, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Return the count, minimum, maximum and mean in ``steps`` bins per power of ten.

    Bins are labelled by ``lower_bound``. Zeros form a separate bin with a null ``bin``, and negative
    values are excluded.
    """
    lower_bound = coalesce(buckets.bin_lower_bound("bin", steps), lit(0))
    return (
        df.filter(col(value) >= 0)
        .groupBy(buckets.log_bin(value, steps).alias("bin"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("avg_value"),
        )
        .select(
            "bin",
            lower_bound.alias("lower_bound"),
            "n",
            "min_value",
            "max_value",
            "avg_value",
        )
    )


def bin_summary(
    df: DataFrame, value: str, by: Sequence[str], steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Summarize integers >= 1 per group and ``bin``, as input for :func:`merge_summaries`."""
    return (
        filter_valid(df, value)
        .groupBy(*by, buckets.log_bin(value, steps).alias("bin"))
        .agg(*_summary_aggregates(value))
        .withColumn("sum_value", col("sum_value").cast("bigint"))
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial summaries of disjoint sets of rows into one summary per group."""
    return summaries.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("sum_value").alias("sum_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def size_distribution(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the distribution of each group's row count and total across powers of ten.

    ``city_share`` is the decade's share of the rows, and ``pop_share_at_least`` is the share of the
    total in this decade and above. Each window partition has at most 19 rows.
    """
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("decade"))
    total = col("total_pop").cast("double")
    return (
        filter_valid(df, value)
        .groupBy(*by, buckets.integer_log10(value).alias("decade"))
        .agg(F.count("*").alias("n"), F.sum(value).alias("total_pop"))
        .withColumns(
            {
                "city_share": col("n") / F.sum("n").over(group_window),
                "pop_share_at_least": F.sum(total).over(cumulative_window)
                / F.sum(total).over(group_window),
            }
        )
    )


def histogram_drift(
    old: DataFrame,
    new: DataFrame,
    value: str,
    by: Sequence[str],
    base: float | None = None,
) -> DataFrame:
    """Return each group's counts of values >= 1, ``n_old`` and ``n_new``, and their ``drift``.

    Drift is the total variation distance: the fraction of new values that would have to change
    :func:`log_histogram` bucket to match the old distribution. It ranges from 0 to 1, and is null if
    either side is empty.
    """
    combined = tagged_union(
        {"old": old.select(*by, value), "new": new.select(*by, value)}, "_side"
    )
    counts = {f"n_{side}": count_if(col("_side") == side) for side in ("old", "new")}
    old_share, new_share = (
        try_divide(n, F.sum(n).over(Window.partitionBy(*by))) for n in counts
    )
    return (
        filter_valid(combined, value)
        .groupBy(*by, buckets.log_bucket(value, base))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumn("drift", F.abs(new_share - old_share) / 2)
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in (*counts, "drift")])
    )


def _summary_aggregates(value: str) -> list[Column]:
    return [
        F.count("*").alias("n"),
        exact_sum(value).alias("sum_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _summary_output_columns() -> list[Column | str]:
    return [
        "n",
        integer_quotient("sum_value", "n").alias("avg_value"),
        "max_value",
        "min_value",
    ]
