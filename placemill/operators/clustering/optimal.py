"""One-dimensional clustering with a provably near-optimal sum of squared errors.

Iterative fitting only finds a local optimum. In one dimension, clusters are contiguous segments of
the sorted values, so dynamic programming finds the optimal clustering of a histogram's cells. Let B
be its cost with each cell collapsed to its mean, and W an upper bound on the within-cell scatter.
Its centres then cost at most B + W on the input rows, and by the triangle inequality no centres
cost less than (sqrt B - sqrt W) ** 2. Cells are split until W is at most B / 1000, which gives an
approximation ratio below 1.07.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from placemill.functions.columns import double_array
from placemill.operators.clustering.assignment import with_cluster
from placemill.operators.clustering.cells import (
    prepare_observations,
    solve_with_refinement,
)
from placemill.operators.clustering.iteration import Cells
from placemill.operators.clustering.steps import validate_cluster_count
from placemill.operators.small_tables import create_local_table

_SCATTER_TOLERANCE = 1e-3
# The search is quadratic in the number of cells, so start coarse and refine gradually.
_RESOLUTION = 32
_BINS_PER_SCAN = 512


def fit_near_optimal_clusters(df: DataFrame, value: str, k: int) -> DataFrame:
    """Fit up to ``k`` centres and return ``cluster, center, n, sse``.

    Centres are not necessarily data values. One scan is usually enough to find them, and another
    computes ``n`` and ``sse`` exactly.
    """
    validate_cluster_count(k)
    values = prepare_observations(df, value)
    centers = solve_with_refinement(
        values, lambda cells: _certified_centers(cells, k), _RESOLUTION, _BINS_PER_SCAN
    )
    error = col("value") - get(double_array(centers), col("cluster"))
    cluster_stats = (
        with_cluster(values, "value", centers)
        .groupBy("cluster")
        .agg(count("*").alias("n"), F.sum(error * error).alias("sse"))
    )
    model = create_local_table(
        df.sparkSession, enumerate(centers), "cluster int, center double"
    )
    return model.join(cluster_stats, "cluster", "left").fillna(0, ["n", "sse"])


def find_optimal_segments(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Split ascending weighted points into ``k`` segments that minimize the squared error.

    Return the segment boundaries and the total error.
    """
    num_points = len(points)
    cost = np.full((k + 1, num_points + 1), np.inf)
    cost[0, 0] = 0.0
    last_start = np.zeros((k + 1, num_points + 1), dtype=int)
    for stop in range(1, num_points + 1):
        # Accumulate backwards, relative to the last point, so distant points cause no precision loss.
        weight = weights[stop - 1 :: -1]
        offset = points[stop - 1 :: -1] - points[stop - 1]
        moment = np.cumsum(weight * offset)
        segment_cost = np.cumsum(
            weight * offset * offset
        ) - moment * moment / np.cumsum(weight)
        candidates = cost[:-1, :stop] + segment_cost[::-1]
        last_start[1:, stop], cost[1:, stop] = candidates.argmin(
            axis=1
        ), candidates.min(axis=1)
    boundaries = [num_points]
    for num_segments in range(k, 0, -1):
        boundaries.append(int(last_start[num_segments, boundaries[-1]]))
    return boundaries[::-1], float(cost[k, num_points])


def _certified_centers(cells: Cells, k: int) -> list[float]:
    """Return the optimal centres for the cells.

    Cells whose scatter is too large to guarantee the error bound are flagged for refinement.
    """
    if not len(cells):
        return []
    means = (cells.total / cells.weight).clip(cells.low, cells.high)
    boundaries, cost = find_optimal_segments(means, cells.weight, min(k, len(cells)))
    # Upper bound on each cell's scatter, given its minimum, maximum and mean.
    scatter = cells.weight * (cells.high - means) * (means - cells.low)
    scatter_limit = _SCATTER_TOLERANCE * cost
    if len(cells) <= k:
        cells.doubtful[:] = True
    elif scatter.sum() > scatter_limit:
        sort_order = np.argsort(scatter)
        cells.doubtful[
            sort_order[np.cumsum(scatter[sort_order]) > scatter_limit / 2]
        ] = True
    return [
        float(means[a] + np.average(means[a:b] - means[a], weights=cells.weight[a:b]))
        for a, b in zip(boundaries, boundaries[1:])
    ]
