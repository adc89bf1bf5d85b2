"""The initialization and update steps of a clustering fit, built from plain aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when, zeroifnull

from placemill.functions.validity import is_finite
from placemill.operators.cleaning import distinct_rows
from placemill.operators.clustering.assignment import assign_nearest, number_centers
from placemill.operators.small_tables import (
    skew_safe_join,
    create_local_table,
    checkpoint_and_measure,
)
from placemill.operators.topk import top_k_rows
from placemill.storage.workspace import checkpoint

# Extra rows in the initial seed search, to allow for duplicates.
_EXTRA_SEED_ROWS = 100


class TooFewValuesError(ValueError):
    """Raised when there are fewer distinct values than centres to initialize."""

    def __init__(self, k: int, found: int):
        super().__init__(
            f"{k} centres need {k} distinct values, but there are only {found}"
        )


def validate_cluster_count(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def weighted_values(df: DataFrame, value: str) -> DataFrame:
    """Return each distinct finite ``value`` as a double, with its row count as ``weight``."""
    values = df.filter(is_finite(value)).select(
        col(value).cast("double").alias("value")
    )
    return distinct_rows(values, ["value"], count="weight")


def get_first_distinct_points(
    df: DataFrame, columns: Sequence[str], k: int, order_by: str
) -> list[Row]:
    """Return the first ``k`` distinct values of ``columns``, sorted, each with its first position.

    They are almost always among the leading rows, so the full table is grouped only as a fallback.
    """
    validate_cluster_count(k)
    points = df.select(*columns, order_by)
    for candidates in (top_k_rows(points, [order_by], k + _EXTRA_SEED_ROWS), points):
        distinct_points = candidates.groupBy(*columns).agg(
            F.min(order_by).alias("_first")
        )
        first_points = distinct_points.orderBy("_first").take(k)
        if len(first_points) == k:
            return sorted(first_points)
    raise TooFewValuesError(k, len(first_points))


def seed_centers(df: DataFrame, value: str, k: int, order_by: str) -> DataFrame:
    """Return the first ``k`` distinct finite values as ``cluster, center, first_<order_by>``."""
    values = df.filter(is_finite(value)).withColumn("_value", col(value).cast("double"))
    seeds = get_first_distinct_points(values, ["_value"], k, order_by)
    schema = f"cluster int, center double, first_{order_by} bigint"
    return create_local_table(
        df.sparkSession, [(i, *seed) for i, seed in enumerate(seeds)], schema
    )


def update_centers(df: DataFrame, value: str, centers: DataFrame) -> DataFrame:
    """Run one iteration on a model of any size and return ``cluster, old_center, n, mean, center``.

    An empty cluster keeps its centre. One scan computes the means and another finds the nearest
    members on either side of them; both emit only one row per cluster.
    """
    v, mean = col("value"), col("mean")
    values = df.select(col(value).cast("double").alias("value"))
    members = assign_nearest(values, "value", centers).drop("center")
    means = checkpoint_and_measure(
        members.groupBy("cluster").agg(count("*").alias("n"), avg(v).alias("mean"))
    )
    candidates = checkpoint(
        skew_safe_join(members, means, ["cluster"])
        .groupBy("cluster", "n", "mean")
        .agg(
            F.max(when(v <= mean, v)).alias("below"),
            F.min(when(v > mean, v)).alias("above"),
        )
    )
    above_if_nearer = when(col("above") - mean < mean - col("below"), col("above"))
    return (
        number_centers(centers)
        .join(candidates, "cluster", "left")
        .select(
            "cluster",
            col("center").alias("old_center"),
            zeroifnull("n").alias("n"),
            "mean",
            coalesce(above_if_nearer, "below", "above", "center").alias("center"),
        )
    )
