"""Filter and aggregate points within a radius of the origin or of selected hubs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from placemill.functions.geometry import is_within_radius, squared_distance
from placemill.operators.numbering import cumulative_sums
from placemill.operators.small_tables import skew_safe_join
from placemill.operators.topk import top_k_rows

# Grid cells are slightly wider than the radius, so rounding can't put a neighbour two cells away.
_CELL_MARGIN = 1 + 1e-6


def filter_within_radius(
    df: DataFrame, x: str, y: str, radius: float = 1.0, inclusive: bool = False
) -> DataFrame:
    """Keep the points within ``radius`` of the origin, including the boundary if ``inclusive``."""
    return df.filter(is_within_radius(x, y, radius, inclusive))


def radius_share(
    df: DataFrame,
    x: str,
    y: str,
    radius: float = 1.0,
    inclusive: Sequence[bool] = (False, True),
) -> DataFrame:
    """Count the points inside and outside the circle, with one row per ``inclusive`` setting.

    Points with a null or NaN coordinate count as outside. For points uniformly distributed over the
    unit square and a radius of 1, ``share`` estimates pi / 4.
    """
    counts = [
        struct(
            lit(include_boundary).alias("inclusive"),
            count_if(is_within_radius(x, y, radius, include_boundary)).alias("n_in"),
        )
        for include_boundary in inclusive
    ]
    return (
        df.agg(array(*counts).alias("counts"), count("*").alias("n"))
        .select(inline("counts"), "n")
        .withColumns(
            {"n_out": col("n") - col("n_in"), "share": try_divide("n_in", "n")}
        )
        .select("inclusive", "n_in", "n_out", "n", "share")
    )


def running_radius_share(
    df: DataFrame, x: str, y: str, batch: str, radius: float = 1.0
) -> DataFrame:
    """Return cumulative ``n``, ``n_in`` and ``share`` (see :func:`radius_share`) per integer ``batch``."""
    inside_flag = when(is_within_radius(x, y, radius, inclusive=False), 1).otherwise(0)
    sums = cumulative_sums(df, batch, {"n": lit(1), "n_in": inside_flag})
    counts = sums.select(batch, "running_n", "running_n_in").toDF(batch, "n", "n_in")
    return counts.withColumn("share", col("n_in") / col("n"))


def totals_around_hubs(
    df: DataFrame,
    row_id: str,
    value: str,
    x: str,
    y: str,
    num_hubs: int,
    radius: float = 1.0,
) -> DataFrame:
    """Count and sum the rows closer than ``radius`` to each of the top ``num_hubs`` rows by value.

    Ties are broken by the lowest id. Each hub is replicated to its 3x3 block of grid cells, so a
    row is only compared with nearby hubs. Returns the hub's id and value, ``n_near`` and
    ``pop_near``.
    """
    if not radius > 0:
        raise ValueError(f"the radius must be above 0, not {radius}")

    def cell_index(axis: str) -> Column:
        return floor(col(axis) / (radius * _CELL_MARGIN))

    hub_cells = (
        top_k_rows(df.select(row_id, value, x, y), [desc(value), row_id], num_hubs)
        .toDF("_hub", "_hub_value", "_hub_x", "_hub_y")
        .withColumn(
            "_cell_x",
            explode(sequence(cell_index("_hub_x") - 1, cell_index("_hub_x") + 1)),
        )
        .withColumn(
            "_cell_y",
            explode(sequence(cell_index("_hub_y") - 1, cell_index("_hub_y") + 1)),
        )
    )
    places = df.select(
        value, x, y, cell_index(x).alias("_cell_x"), cell_index(y).alias("_cell_y")
    )
    is_near = squared_distance([x, y], ["_hub_x", "_hub_y"]) < radius * radius
    return (
        skew_safe_join(places, hub_cells, ["_cell_x", "_cell_y"], where=is_near)
        .groupBy("_hub", "_hub_value")
        .agg(count("*"), F.sum(value))
        .toDF(row_id, value, "n_near", "pop_near")
    )
