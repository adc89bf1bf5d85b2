"""Per-group convex hulls.

The first scan finds each group's extreme points in eight directions. The second filters out the
points inside that octagon, which is nearly all of them, before the shuffle (the Akl-Toussaint
heuristic). Large groups are then salted and their partial hulls merged, which is exact because
every vertex of the full hull is also a vertex of a partial hull.
"""

import sys
from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    hypot,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from placemill.operators.small_tables import skew_safe_join

# Pickle by value: part of this module runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each group gets one partial hull per this many input rows.
ROWS_PER_PART = 1_000_000

_DIRECTIONS = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
# Exceeds the rounding error of a cross product of coordinate differences in degrees.
_TOLERANCE = 1e-9


def compute_convex_hulls(
    df: DataFrame, by: Sequence[str], x: str, y: str, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Return each group's hull vertices as ``corners``, anticlockwise from the lowest ``x``.

    Vertices are structs of ``x`` and ``y``. Coordinates must be finite. Collinear points yield
    their two endpoints, and identical points yield a single vertex.
    """
    points = df.select(
        *by, col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )
    octagons = points.groupBy(*by).agg(
        ceil(count("*") / rows_per_part).alias("_parts"),
        *[
            max_by(axis, col("x") * dx + col("y") * dy).alias(f"_{axis}{i}")
            for i, (dx, dy) in enumerate(_DIRECTIONS)
            for axis in "xy"
        ],
    )
    hull_udf = arrow_udf(_build_hulls, "array<struct<x: double, y: double>>")
    return (
        skew_safe_join(points, octagons, by)
        .filter(~_is_inside_octagon())
        .groupBy(*by, pmod(xxhash64("x", "y"), "_parts"))
        .agg(hull_udf(collect_set(struct("x", "y"))).alias("corners"))
        .groupBy(*by)
        .agg(hull_udf(flatten(collect_list("corners"))).alias("corners"))
    )


def area(vertices: Column) -> Column:
    """Return the area of a convex hull."""
    origin = get(vertices, 0)
    return (
        _sum_over_edges(
            vertices, lambda a, b: _cross_product(*((p.x, p.y) for p in (origin, a, b)))
        )
        / 2
    )


def perimeter(vertices: Column) -> Column:
    """Return the perimeter of a convex hull."""
    return _sum_over_edges(vertices, lambda a, b: hypot(a.x - b.x, a.y - b.y))


def _sum_over_edges(vertices: Column, edge_fn) -> Column:
    terms = transform(
        vertices, lambda a, i: edge_fn(a, get(vertices, (i + 1) % size(vertices)))
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _is_inside_octagon() -> Column:
    vertices = [(col(f"_x{i}"), col(f"_y{i}")) for i in range(len(_DIRECTIONS))]
    edge_checks = [
        (_cross_product(a, b, (col("x"), col("y"))) > _TOLERANCE)
        | ((a[0] == b[0]) & (a[1] == b[1]))
        for a, b in zip(vertices, vertices[1:] + vertices[:1])
    ]
    return reduce(and_, edge_checks, col("_x0") > col("_x4"))


def _cross_product(origin, a, b):
    """Return the cross product, positive if ``origin`` -> ``a`` -> ``b`` turns left. Accepts columns."""
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def _build_hulls(point_lists: pa.Array) -> pa.Array:
    hulls = []
    for points in point_lists:
        sorted_points = sorted(
            set(zip(*(axis.to_pylist() for axis in points.values.flatten())))
        )
        hulls.append(
            _half_hull(sorted_points)[:-1] + _half_hull(sorted_points[::-1])[:-1]
            or sorted_points
        )
    return pa.array(hulls, pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))


def _half_hull(points: list[tuple]) -> list[tuple]:
    chain = []
    for point in points:
        while len(chain) > 1 and _cross_product(chain[-2], chain[-1], point) <= 0:
            chain.pop()
        chain.append(point)
    return chain
