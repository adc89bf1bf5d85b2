"""Distance-based clustering in two or more dimensions, with data points as centres.

Distinct points are materialized once, sorted by their cell in a bounded grid, and pre-aggregated
per cell. Each iteration assigns whole cells using these aggregates. It reads individual points only
from the few cells on a cluster boundary or near a mean, and the scan skips the rest. The result is
the same as that of a full scan.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, get, least, lit, struct

from placemill.functions.columns import double_array
from placemill.functions.geometry import squared_distance
from placemill.functions.validity import is_finite
from placemill.operators.cleaning import distinct_rows
from placemill.operators.clustering.assignment import with_nearest_center_index
from placemill.operators.clustering.fit import MAX_ITERATIONS
from placemill.operators.clustering.steps import get_first_distinct_points
from placemill.operators.ordering import sort_rows
from placemill.operators.small_tables import create_local_table
from placemill.storage.workspace import materialize

Point = tuple[float, ...]

MAX_CELLS = 65_536
# Widens bounds on squared distances to allow for floating-point rounding error.
_MARGIN = 1 + 1e-9


def fit_point_clusters(
    df: DataFrame,
    columns: Sequence[str],
    k: int,
    order_by: str,
    max_iter: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit ``k`` centres, seeded from the first distinct points.

    Return ``cluster, *columns, n, iterations``. Ties go to the lexicographically smaller point, and
    clusters are numbered in the same order.
    """
    axes = {f"_axis_{i}": col(name).cast("double") for i, name in enumerate(columns)}
    valid_df = reduce(DataFrame.where, map(is_finite, columns), df).withColumns(axes)
    centers = [
        tuple(seed[:-1])
        for seed in get_first_distinct_points(valid_df, list(axes), k, order_by)
    ]
    grid = _Grid(valid_df.select(*axes))
    (sizes, means), iterations = grid.means(centers), 0
    while iterations < max_iter:
        iterations += 1
        new_centers = grid.nearest_members(centers, means)
        if new_centers == centers:
            break
        centers, (sizes, means) = new_centers, grid.means(new_centers)
    model_rows = [
        (i, *center, sizes[i], iterations) for i, center in enumerate(centers)
    ]
    coordinate_fields = ", ".join(f"`{name}` double" for name in columns)
    schema = f"cluster int, {coordinate_fields}, n bigint, iterations int"
    return create_local_table(df.sparkSession, model_rows, schema)


class _Grid:
    """A grid index of materialized points, with each non-empty cell's count, sums and bounding box."""

    def __init__(self, points: DataFrame):
        self.axes = axes = points.columns
        weighted = distinct_rows(points, axes, count="n").withColumn(
            "cell", _grid_cell_id(points)
        )
        self.points = materialize(sort_rows(weighted, ["cell"]), "points")
        bounds = [agg_func(axis) for agg_func in (F.min, F.max) for axis in axes]
        cells = self.points.groupBy("cell").agg(*bounds, *self._totals()).toArrow()
        self.ids, *columns = (
            column.to_numpy() for column in cells.sort_by("cell").columns
        )
        parts = np.split(np.column_stack(columns), [len(axes), 2 * len(axes)], axis=1)
        self.lows, self.highs, self.totals = parts

    def means(self, centers: list[Point]) -> tuple[list[int], np.ndarray]:
        """Return each cluster's size and mean. An empty cluster uses its centre as the mean."""
        labels = self._owners(centers)
        totals = np.array(
            [self.totals[labels == i].sum(axis=0) for i in range(len(centers))]
        )
        for i, *boundary_totals in self._aggregate(
            labels < 0, centers, *self._totals()
        ):
            totals[i] += boundary_totals
        sizes, sums = totals[:, :1], totals[:, 1:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centers)
        return sizes.ravel().astype(np.int64).tolist(), means

    def nearest_members(self, centers: list[Point], means: np.ndarray) -> list[Point]:
        """Return the member of each cluster that is nearest to its mean, in ascending order."""
        labels = self._owners(centers)
        is_candidate = np.zeros(len(self.ids), bool)
        for i, mean in enumerate(means):
            min_sq_dist, max_sq_dist = self._distances(mean)
            # Known members bound the distance: the centre and every point of a fully assigned cell.
            upper_bound = max_sq_dist[labels == i].min(
                initial=((mean - centers[i]) ** 2).sum()
            )
            is_candidate |= min_sq_dist <= upper_bound * _MARGIN
        cluster_mean = [get(double_array(axis), "cluster") for axis in means.T]
        nearest = F.min(struct(squared_distance(self.axes, cluster_mean), *self.axes))
        new_centers = list(centers)
        for i, (_, *member) in self._aggregate(is_candidate, centers, nearest):
            new_centers[i] = tuple(member)
        return sorted(new_centers)

    def _totals(self) -> list[Column]:
        return [F.sum("n"), *[F.sum(col(axis) * col("n")) for axis in self.axes]]

    def _distances(self, point: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum squared distance from a point to each cell's bounding box."""
        below = self.lows - point
        above = point - self.highs
        nearest = np.maximum(below, above).clip(0)
        farthest = np.minimum(below, above)
        return (nearest**2).sum(axis=1), (farthest**2).sum(axis=1)

    def _owners(self, centers: list[Point]) -> np.ndarray:
        """Return, per cell, the cluster that contains all its points, or -1 if that is uncertain.

        The difference of two squared distances is linear in the point, so its extremes lie at the
        corners of the bounding box.
        """
        midpoints = self.lows / 2 + self.highs / 2
        half_widths = self.highs / 2 - self.lows / 2
        (labels, num_candidates), min_sq_dist = (
            np.zeros((2, len(self.ids)), np.int64),
            np.inf,
        )
        for i, center in enumerate(centers):
            sq_dist = ((midpoints - center) ** 2).sum(axis=1)
            labels[sq_dist < min_sq_dist], min_sq_dist = i, np.minimum(
                min_sq_dist, sq_dist
            )
        for center in centers:
            max_delta = 2 * (
                half_widths * np.abs(np.array(centers)[labels] - center)
            ).sum(axis=1)
            num_candidates += ((midpoints - center) ** 2).sum(axis=1) <= (
                min_sq_dist + max_delta
            ) * _MARGIN
        return np.where(num_candidates == 1, labels, -1)

    def _aggregate(
        self, cell_mask: np.ndarray, centers: list[Point], *aggregates: Column
    ) -> list:
        """Aggregate the points of the selected cells by cluster."""
        if not cell_mask.any():
            return []
        points = self.points.filter(
            f"cell IN ({','.join(map(str, self.ids[cell_mask]))})"
        )
        members = with_nearest_center_index(points, self.axes, centers)
        return members.groupBy("cluster").agg(*aggregates).collect()


def _grid_cell_id(points: DataFrame) -> Column:
    """Return each point's cell ID in a uniform grid over the bounding box of all points."""
    cells_per_axis = int(MAX_CELLS ** (1 / len(points.columns)))
    cell_id = lit(0)
    bounds = points.agg(
        *[array(F.min(axis), F.max(axis)) for axis in points.columns]
    ).first()
    for axis, (low, high) in zip(points.columns, bounds):
        normalized = (col(axis) / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        cell_id = cell_id * cells_per_axis + least(
            floor(normalized * cells_per_axis), lit(cells_per_axis - 1)
        ).cast("int")
    return cell_id
