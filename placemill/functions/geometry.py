"""Planar geometry. Degrees are treated as Cartesian coordinates, with no antimeridian wrapping."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column

from placemill.functions.columns import ColumnOrName, as_column


def squared_distance(
    left: Sequence[ColumnOrName], right: Sequence[ColumnOrName | float]
) -> Column:
    """Return the squared Euclidean distance between two points."""
    deltas = [as_column(a) - as_column(b) for a, b in zip(left, right, strict=True)]
    return reduce(add, [delta * delta for delta in deltas])


def is_within_radius(
    x: ColumnOrName, y: ColumnOrName, radius: float, inclusive: bool
) -> Column:
    """Return true if the point is within ``radius`` of the origin. Null and NaN never match."""
    if not radius >= 0:
        raise ValueError(f"the radius must be at least 0, not {radius}")
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    distance_sq = x * x + y * y
    radius_sq = float(radius) * float(radius)
    return distance_sq <= radius_sq if inclusive else distance_sq < radius_sq
