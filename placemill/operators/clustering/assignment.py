"""Assign rows to the nearest of a given set of centers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from placemill.functions.columns import ColumnOrName, as_column, double_array
from placemill.functions.geometry import squared_distance
from placemill.functions.validity import is_finite
from placemill.operators.clustering.iteration import decision_boundaries
from placemill.operators.numbering import running_totals
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.operators.topk import top_k_rows

# Maximum number of centers to inline in the query plan as a literal.
MAX_INLINE_CENTERS = 65_535
# Maximum number of split points for the join. At this limit, each row is compared with about one
# in every 2,000 centers.
_MAX_SPLIT_POINTS = 4095


def count_below(
    df: DataFrame, value: ColumnOrName, sorted_array: Column, max_length: int, name: str
) -> DataFrame:
    """Add column ``name`` with the number of ``sorted_array`` elements less than ``value``.

    The binary search is unrolled into one projection per step so that it stays within codegen.
    """
    result = df.withColumns(
        {"_sorted": sorted_array, "_sought": as_column(value), "_at": lit(0)}
    )
    for bit in reversed(range(max_length.bit_length())):
        stride = 1 << bit
        step = f"if(get(_sorted, _at + {stride - 1}) < _sought, {stride}, 0)"
        result = result.withColumn("_at", expr(f"_at + {step}"))
    return result.withColumn(name, col("_at")).drop("_sorted", "_sought", "_at")


def with_cluster(df: DataFrame, value: str, centers: Sequence[float]) -> DataFrame:
    """Add the index of the nearest center as ``cluster``.

    ``centers`` must be distinct and ascending. The label is null if the value is not finite or
    there are no centers. No shuffle is needed, so this also works on streaming DataFrames.
    """
    boundaries = decision_boundaries(centers)
    value_col = col(value).cast("double")
    indexed_df = count_below(
        df, value_col, double_array(boundaries), len(boundaries), "cluster"
    )
    is_assignable = is_finite(value) & lit(len(centers) > 0)
    return indexed_df.withColumn("cluster", when(is_assignable, col("cluster")))


def label_clusters(df: DataFrame, value: str, centers: Sequence[float]) -> DataFrame:
    """Apply :func:`with_cluster`, dropping rows that would get a null label."""
    return with_cluster(
        df.filter(is_finite(value) & lit(len(centers) > 0)), value, centers
    )


def with_nearest_center_index(
    df: DataFrame,
    axes: Sequence[str],
    centers: Sequence[Sequence[float]],
    name: str = "cluster",
) -> DataFrame:
    """Add the index of the nearest of a few multidimensional centers. Ties go to the first."""
    distances = {
        f"_distance_{i}": squared_distance(axes, c) for i, c in enumerate(centers)
    }
    # Project each distance into its own column so that it is computed only once.
    cases = " ".join(
        f"WHEN {distance} THEN {i}" for i, distance in enumerate(distances)
    )
    return (
        df.withColumns(distances)
        .withColumn("_least", least(*distances, lit(None)))
        .select(*df.columns, expr(f"CASE _least {cases} END").alias(name))
    )


def select_valid_centers(centers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct finite ``center`` values of each model."""
    return (
        centers.filter(is_finite("center"))
        .select(*by, col("center").cast("double"))
        .distinct()
    )


def collect_centers_if_small(
    centers: DataFrame, limit: int = MAX_INLINE_CENTERS
) -> list[float] | None:
    """Collect a model's valid centers in ascending order, or return None if over ``limit``."""
    finite_df = centers.filter(is_finite("center")).select(
        col("center").cast("double") + 0.0
    )
    # Deduplicating needs a shuffle, so only do it if the raw rows exceed the limit.
    for candidate_df in (finite_df, finite_df.distinct()):
        rows = candidate_df.take(limit + 1)
        if len(rows) <= limit:
            return sorted({center for (center,) in rows})
    return None


def collect_centers(centers: DataFrame) -> list[float]:
    """Collect all valid centers in ascending order.

    Unlike :func:`collect_centers_if_small`, this has no size limit. It is meant for the fitting
    functions, which return their model as a list.
    """
    return sorted(select_valid_centers(centers).toArrow()["center"].to_pylist())


def number_centers(centers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`select_valid_centers` with a zero-based ``cluster`` index per model."""
    valid_centers = checkpoint_and_measure(select_valid_centers(centers, by))
    if valid_centers.is_small:
        window = Window.partitionBy(*by).orderBy("center")
        return valid_centers.table.withColumn("cluster", row_number().over(window) - 1)
    cluster = (col("position") - 1).cast("int").alias("cluster")
    return running_totals(valid_centers.table, ["center"], by).select(
        *by, "center", cluster
    )


def assign_nearest(
    df: DataFrame,
    value: str,
    centers: DataFrame,
    how: str = "inner",
    inline_limit: int = MAX_INLINE_CENTERS,
) -> DataFrame:
    """Add the ``cluster`` and ``center`` nearest to ``value`` from a stored model.

    Rows without a finite value are dropped, or kept with null labels if ``how`` is ``left``. Models
    with up to ``inline_limit`` centers are inlined and binary-searched; larger ones are joined.
    """
    center_values = collect_centers_if_small(centers, inline_limit)
    if center_values is None:
        return join_nearest(df, value, centers, how=how)
    label_fn = {"inner": label_clusters, "left": with_cluster}[how]
    center = get(double_array(center_values), col("cluster"))
    return label_fn(df, value, center_values).withColumn("center", center)


def join_nearest(
    df: DataFrame,
    value: str,
    centers: DataFrame,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each row to its nearest center in every model, where ``by`` identifies the model.

    Values are range-partitioned into cells, using a bounded sample of the centers as split points,
    and each center is replicated to every cell between its two neighbors. The result is an
    equi-join on the cell that compares each row only with nearby centers. Skewed cells are salted.
    """
    numbered_df = number_centers(centers, by)
    max_model_size = (
        numbered_df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0
    )
    split_points = collect_centers(
        top_k_rows(
            numbered_df, [xxhash64("center")], min(max_model_size, _MAX_SPLIT_POINTS)
        )
    )

    def with_cell(input_df: DataFrame, search_col: Column, name: str) -> DataFrame:
        indexed_df = count_below(
            input_df, search_col, double_array(split_points), len(split_points), name
        )
        # The explode stops the optimizer from inlining the search into the join condition.
        return indexed_df.withColumn(name, explode(array(name)))

    center = col("center")
    below = col("_below")
    above = col("_above")
    ranges_df = with_cell(
        with_cell(_with_adjacent_centers(numbered_df, by), below, "_from"), above, "_to"
    )
    candidates_df = ranges_df.withColumn(
        "_cell", explode(sequence("_from", "_to"))
    ).drop("_from", "_to")
    v = col(value).cast("double")
    is_nearest = is_finite(v) & (v - below > center - v) & (v - center <= above - v)
    joined_df = skew_safe_join(
        with_cell(df, v, "_cell"), candidates_df, ["_cell"], how, is_nearest
    )
    return joined_df.select(*df.columns, *by, "cluster", "center")


def _with_adjacent_centers(numbered_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the adjacent centers ``_below`` and ``_above``, avoiding a window over a whole model."""

    def center_at(offset: int) -> Column:
        return F.max(when(col("_step") == offset, col("center")))

    return (
        numbered_df.withColumn("_step", explode(sequence(lit(-1), lit(1))))
        .groupBy(*by, (col("cluster") - col("_step")).alias("cluster"))
        .agg(
            center_at(0).alias("center"),
            coalesce(center_at(-1), lit(float("-inf"))).alias("_below"),
            coalesce(center_at(1), lit(float("inf"))).alias("_above"),
        )
        .filter(col("center").isNotNull())
    )
