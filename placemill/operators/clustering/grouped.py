"""Per-group cluster fitting that scales to any number and size of groups."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, posexplode, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.functions.buckets import magnitude_cell
from placemill.operators.clustering.cells import (
    REACH,
    RESOLUTION,
    prepare_observations,
    split_ranges,
    summarize_cells,
    with_range_index,
)
from placemill.operators.clustering.fit import MAX_ITERATIONS
from placemill.operators.clustering.iteration import Cells
from placemill.operators.clustering.steps import validate_cluster_count
from placemill.operators.small_tables import skew_safe_join
from placemill.storage.workspace import checkpoint

# Groups with at most this many distinct values start with one cell per value.
EXACT_CELLS_LIMIT = 131_072

# The result of one fit attempt for a group, with the ranges to split before the next attempt.
# The result is final if there are no ranges.
_FIT_ATTEMPT_SCHEMA = (
    "centers array<double>, sizes array<bigint>, iterations int,"
    " lows array<double>, highs array<double>"
)


def fit_per_group(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    k: int,
    order_by: str,
    max_iter: int = MAX_ITERATIONS,
    exact_cells_limit: int = EXACT_CELLS_LIMIT,
) -> DataFrame:
    """Fit up to ``k`` centers per group, returning the keys and ``cluster, center, n, iterations``.

    This uses the histogram refinement from ``cells``, but each group's histogram stays in Spark and
    is fitted on an executor. The number of cells per group is bounded regardless of skew.
    Low-cardinality groups finish on the first attempt, and only the remaining groups are refined.
    """
    validate_cluster_count(k)
    values_df = checkpoint(
        prepare_observations(df, value, order_by, by)
        .groupBy(*by, "value")
        .agg(F.sum("weight").alias("weight"), F.min("order").alias("order"))
    )
    large_groups_df = values_df.groupBy(*by).agg(count("*").alias("_distinct"))
    large_groups_df = large_groups_df.where(col("_distinct") > exact_cells_limit)
    cell_key = when(col("_distinct").isNull(), col("value"))
    cell_key = cell_key.otherwise(magnitude_cell("value", RESOLUTION))
    cells_df = summarize_cells(
        skew_safe_join(values_df, large_groups_df, by, "left"), [cell_key], by
    )

    finished_dfs = []
    while True:
        metrics = Observation()
        attempts_df = _attempt_fits(cells_df, by, k, max_iter)
        attempts_df = checkpoint(
            attempts_df.observe(metrics, F.max(size("lows")).alias("ranges"))
        )
        finished_dfs.append(attempts_df.where(size("lows") == 0))
        max_ranges = metrics.get["ranges"]
        if not max_ranges:
            break
        pending_df = attempts_df.where(size("lows") > 0).select(*by, "lows", "highs")
        range_args = (col("lows"), col("highs"), max_ranges)
        refined_df = split_ranges(
            skew_safe_join(values_df, pending_df, by), *range_args, by
        )
        coarse_df = with_range_index(
            skew_safe_join(cells_df, pending_df, by), "low", *range_args
        )
        unchanged_df = coarse_df.where(col("_range").isNull()).select(
            refined_df.columns
        )
        cells_df = checkpoint(refined_df.union(unchanged_df))

    clusters = posexplode(arrays_zip("centers", "sizes")).alias("cluster", "fitted")
    return (
        reduce(DataFrame.union, finished_dfs)
        .select(*by, clusters, "iterations")
        .withColumns({"center": col("fitted.centers"), "n": col("fitted.sizes")})
        .select(*by, "cluster", "center", "n", "iterations")
    )


def _attempt_fits(
    cells_df: DataFrame, by: Sequence[str], k: int, max_iter: int
) -> DataFrame:
    result_schema = StructType.fromDDL(_FIT_ATTEMPT_SCHEMA)
    result_types = to_arrow_schema(result_schema).types
    names = [*by, *result_schema.names]

    def fit_group(group: pa.Table) -> pa.Table:
        histogram = Cells.from_table(group)
        fit = histogram.fit(histogram.seeds(k), 0.0, max_iter)
        results = [fit.centers, fit.sizes, len(fit.steps), *histogram.to_split(REACH)]
        columns = [
            pa.array([result], dtype) for result, dtype in zip(results, result_types)
        ]
        return pa.table(
            [*group.select(list(by)).slice(0, 1).columns, *columns], names=names
        )

    schema = StructType([*cells_df.select(*by).schema, *result_schema])
    return cells_df.groupBy(*by).applyInArrow(fit_group, schema)
