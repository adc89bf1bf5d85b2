"""Single-pass approximate aggregations using fixed-size mergeable sketches.

One sketch per partition and group would still overload the single task that merges a group, so
sketches are merged in two stages: first within buckets of partitions, then across the buckets.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from placemill.operators.ordering import coalesce_for_summary

_MERGE_BUCKETS = 128
# Gives a rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# Gives a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch tracking m items has a count error of at most this factor * N / m.
_FREQUENT_ERROR_FACTOR = 3.5


def approx_percentiles(
    df: DataFrame, value_col: str, key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column, with its count ``n``, per ``key`` and overall.

    Every estimate is a value that occurs in the group.
    """
    sketches_df = _sketch_per_key_and_overall(
        df.filter(col(value_col).isNotNull()),
        key,
        kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE),
        lambda sketch: kll_merge_agg_bigint(sketch, _QUANTILE_SKETCH_SIZE),
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    return sketches_df.select("level", key, "n", *estimates)


def approx_distinct(df: DataFrame, value_col: str, key: str) -> DataFrame:
    """Return the non-null count ``n`` and estimated ``n_distinct``, per ``key`` and overall."""
    sketches_df = _sketch_per_key_and_overall(
        df.filter(col(value_col).isNotNull()).withColumn("_hash", xxhash64(value_col)),
        key,
        hll_sketch_agg("_hash", _DISTINCT_SKETCH_BITS),
        hll_union_agg,
    )
    return sketches_df.select(
        "level", key, "n", hll_sketch_estimate("sketch").alias("n_distinct")
    )


def approx_frequent(
    df: DataFrame, value_col: str, share: float, error: float
) -> DataFrame:
    """Find the values in at least ``share`` of the rows, with their row count ``n_estimate``.

    With N rows, no value in fewer than ``(share - error) * N`` is reported, and estimates are
    within ``error * N``. These bounds are deterministic, not probabilistic.
    """
    if not 0 < error < share <= 1:
        raise ValueError("the error must be above 0 and below the share")
    max_reported = math.ceil(1 / (share - error))
    max_tracked = max(max_reported, math.ceil(2 * _FREQUENT_ERROR_FACTOR / error))
    sketch_agg = call_function(
        "approx_top_k_accumulate", col(value_col), lit(max_tracked)
    )
    merge_agg = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_reported))
    return (
        _sketch_per_bucket(df.filter(col(value_col).isNotNull()), [], sketch_agg)
        # Unlike a global aggregate, grouping by a constant returns no row for empty input.
        .groupBy(lit(True))
        .agg(F.sum("n").alias("n"), merge_agg.alias("sketch"))
        .select("n", inline(top_items))
        .filter(col("count") >= col("n") * (share - error / 2))
        .select(col("item").alias(value_col), col("count").alias("n_estimate"))
    )


def _sketch_per_bucket(
    df: DataFrame, keys: Sequence[str], sketch_agg: Column
) -> DataFrame:
    return (
        coalesce_for_summary(df)
        .withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*keys, "_lane")
        .agg(count("*").alias("n"), sketch_agg.alias("sketch"))
    )


def _sketch_per_key_and_overall(
    df: DataFrame, key: str, sketch_agg: Column, merge_fn: Callable[[str], Column]
) -> DataFrame:
    """Return ``n`` and a ``sketch`` per key, plus a null-key total with ``level`` ``world``."""
    merge_aggs = [F.sum("n").alias("n"), merge_fn("sketch").alias("sketch")]
    level = when(grouping(key) == 1, "world").otherwise(key)
    per_key_df = _sketch_per_bucket(df, [key], sketch_agg).groupBy(key).agg(*merge_aggs)
    return per_key_df.rollup(key).agg(level.alias("level"), *merge_aggs)
