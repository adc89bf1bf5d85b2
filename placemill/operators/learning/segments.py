"""K-means segments over a few standardized features."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    min_by,
    rint,
    sequence,
    try_divide,
    xxhash64,
)

from placemill.functions.aggregates import standard_deviation
from placemill.functions.columns import double_array
from placemill.operators.clustering.assignment import with_nearest_center_index
from placemill.operators.clustering.steps import validate_cluster_count
from placemill.operators.sampling import DEFAULT_SEED
from placemill.storage.workspace import cached

Centers = list[list[float]]

# Coordinates are summed in whole units of this fraction of a standard deviation, so that the sums
# don't depend on their order.
_FIXED_POINT_SCALE = 2**16


def fit_segments(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    key: str,
    seed: int = DEFAULT_SEED,
    starts: int = 4,
    tol: float = 1e-3,
) -> DataFrame:
    """Add a ``segment`` below ``k`` that groups rows with similar finite ``features``.

    Each feature is scaled to variance 1. K-means runs on all rows from several k-means++ starts,
    which share their scans, and the best run labels the rows. A round is one aggregate that returns
    a row per centre. Rounds go on until none explains a further ``tol`` of the variance. The draws
    come from a hash of the unique ``key``, so reruns agree on any cluster.
    """
    validate_cluster_count(k)
    axes = [f"_z{i}" for i in range(len(features))]
    scaled = df.withColumns(dict(zip(axes, _standardize_features(df, features))))
    with cached(scaled.select(col(key).alias("_key"), *axes)) as points:
        if points.isEmpty():
            return df.withColumn("segment", lit(0))
        runs, explained = _init_centers(points, axes, k, starts, seed), [-1.0] * starts
        while True:
            before, (runs, explained) = explained, _update_centers(points, axes, runs)
            if all(new - old <= tol for new, old in zip(explained, before)):
                break
    _, centers = max(zip(explained, runs))
    return with_nearest_center_index(scaled, axes, sorted(centers), "segment").drop(
        *axes
    )


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Moments are cut to ten digits, since their last ones vary with the order of summing."""
    moments = df.agg(*[array(avg(x), standard_deviation(x)) for x in features]).first()
    return [
        (x - float(f"{mean:.9e}")) / float(f"{spread:.9e}") if spread else lit(0.0)
        for x, (mean, spread) in zip(features, moments)
    ]


def _init_centers(
    points: DataFrame, axes: list[str], k: int, starts: int, seed: int
) -> list[Centers]:
    """K-means++: each row races at the speed of its squared distance to the centres so far."""
    runs = [[[0.0] * len(axes)] * k for _ in range(starts)]
    for step in range(k):
        chance = xxhash64("_key", "_run", lit(f"{seed} {step}")) / 2.0**64 + 0.5
        speed = try_divide(col("_distance") if step else lit(1.0), -log(chance))
        fastest = [min_by(axis, -speed) for axis in axes]
        for run, *winner in (
            _assign_clusters(points, axes, runs).groupBy("_run").agg(*fastest).collect()
        ):
            runs[run][step:] = [winner] * (k - step)
    return runs


def _update_centers(
    points: DataFrame, axes: list[str], runs: list[Centers]
) -> tuple[list[Centers], list[float]]:
    """One round of every run: its new centres, and the share of the variance that they explain."""
    sums = [F.sum(rint(col(axis) * _FIXED_POINT_SCALE).cast("bigint")) for axis in axes]
    clusters = (
        _assign_clusters(points, axes, runs)
        .groupBy("_run", "_cluster")
        .agg(count("*"), *sums)
    )
    moved, between, rows = [list(centers) for centers in runs], [0.0] * len(runs), 0
    for run, cluster, size, *totals in sorted(clusters.collect()):
        moved[run][cluster] = [total / size / _FIXED_POINT_SCALE for total in totals]
        between[run] += size * sum(x * x for x in moved[run][cluster])
        rows += size * (run == 0)
    return moved, [squares / rows / len(axes) for squares in between]


def _assign_clusters(
    points: DataFrame, axes: list[str], runs: list[Centers]
) -> DataFrame:
    """Each point once per ``_run``, with its nearest ``_cluster`` and squared ``_distance``.

    The centres are looked up in an array, so that every round can use the same compiled code.
    """
    k, stride = len(runs[0]), len(runs[0]) * len(axes)
    gaps = [
        f"({axis} - _centers[_run * {stride} + {at}])"
        for at, axis in enumerate(axes * k)
    ]
    squares = [expr(f"{gap} * {gap}") for gap in gaps]
    distances = {
        f"_to_{i}": reduce(add, squares[i * len(axes) :][: len(axes)]) for i in range(k)
    }
    cases = " ".join(
        f"WHEN {distance} THEN {i}" for i, distance in enumerate(distances)
    )
    return (
        points.withColumn("_run", explode(sequence(lit(0), lit(len(runs) - 1))))
        .withColumn(
            "_centers",
            double_array(x for run in runs for center in run for x in center),
        )
        .withColumns(distances)
        .withColumn("_distance", least(*distances, lit(None)))
        .withColumn("_cluster", expr(f"CASE _distance {cases} END"))
    )
