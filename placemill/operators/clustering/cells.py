"""An adaptive histogram that is refined in Spark until a computation on it is exact.

Iterating over the rows costs two scans per iteration, and a fit takes dozens of iterations.
Instead, one scan builds a coarse histogram, the entire fit runs on it, and the next scan splits
only the cells (bins) that the fit flagged for refinement. Three to five scans usually resolve all
iterations. Each scan is an aggregation with a map-side combine. Its output size is bounded by the
constants below and by the number of centers and iterations, regardless of row count or cardinality.
The input rows are never shuffled or collected.
"""

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, get, lit, min_by, when

from placemill.functions.buckets import magnitude_cell
from placemill.functions.columns import ColumnOrName, double_array
from placemill.functions.validity import is_finite
from placemill.operators.clustering.assignment import count_below
from placemill.operators.clustering.iteration import Cells

# Initial cells have a relative width of 0.4%. That gives a few thousand cells for population data,
# and never more than 363,520.
RESOLUTION = 256
# Target number of new bins per refinement scan, and the limits on bins per split cell.
BINS_PER_SCAN = 65_536
MIN_PIECES, MAX_PIECES = 16, 4096
# Number of neighboring cells on each side to split along with a flagged cell.
REACH = 1

Result = TypeVar("Result")


def prepare_observations(
    df: DataFrame, value: str, order_by: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Project the finite values to this module's input schema: ``value, weight, order``.

    ``order_by`` is a unique integer column that defines the row order; only seeding needs it.
    """
    return df.filter(is_finite(value)).select(
        *by,
        (col(value).cast("double") + 0.0).alias("value"),
        lit(1).cast("bigint").alias("weight"),
        (col(order_by) if order_by else lit(0)).cast("bigint").alias("order"),
    )


def summarize_cells(
    values_df: DataFrame, cell_keys: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the :class:`Cells` statistics, grouped by ``by`` and ``cell_keys``."""
    stats = {
        "low": F.min("value"),
        "high": F.max("value"),
        "weight": F.sum("weight"),
        "total": F.sum(col("value") * col("weight")),
        "first_order": F.min("order"),
        "first_value": min_by("value", "order"),
    }
    aggregates = [column.alias(name) for name, column in stats.items()]
    return values_df.groupBy(*by, *cell_keys).agg(*aggregates).select(*by, *stats)


def with_range_index(
    df: DataFrame, value: str, lows: Column, highs: Column, max_ranges: int
) -> DataFrame:
    """Add ``_range``, the index of the range that contains ``value``, or null if none does.

    ``lows`` and ``highs`` define up to ``max_ranges`` ranges in ascending order.
    """
    index = col("_range")
    indexed_df = count_below(df, value, highs, max_ranges, "_range")
    matched_index = when(get(lows, index) <= col(value), index)
    # The explode stops the optimizer from inlining the whole search into a downstream filter.
    return indexed_df.withColumn("_range", explode(array(matched_index)))


def split_ranges(
    values_df: DataFrame,
    lows: Column,
    highs: Column,
    max_ranges: int,
    by: Sequence[str] = (),
    bins_per_scan: int = BINS_PER_SCAN,
) -> DataFrame:
    """Split each range into equal-width bins and aggregate the values in each bin."""
    num_bins = min(max(bins_per_scan // max_ranges, MIN_PIECES), MAX_PIECES)
    low = get(lows, col("_range"))
    high = get(highs, col("_range"))
    bin_index = floor((col("value") - low) / (high - low) * num_bins)
    in_range_df = with_range_index(values_df, "value", lows, highs, max_ranges).filter(
        col("_range").isNotNull()
    )
    return summarize_cells(in_range_df, ["_range", bin_index], by)


def solve_with_refinement(
    values_df: DataFrame,
    solve: Callable[[Cells], Result],
    resolution: int = RESOLUTION,
    bins_per_scan: int = BINS_PER_SCAN,
) -> Result:
    """Run ``solve`` on progressively finer histograms until no cell needs refinement.

    ``values_df`` comes from :func:`prepare_observations`. It is scanned once per attempt, so
    materialize it first if it is expensive to compute.
    """
    histogram = summarize_cells(
        values_df, [magnitude_cell("value", resolution)]
    ).toArrow()
    while True:
        cells = Cells.from_table(histogram)
        result = solve(cells)
        lows, highs = cells.to_split(REACH)
        if not lows:
            return result
        refined_df = split_ranges(
            values_df,
            double_array(lows),
            double_array(highs),
            len(lows),
            (),
            bins_per_scan,
        )
        unchanged_cells = histogram.filter(~np.isin(histogram["low"].to_numpy(), lows))
        histogram = pa.concat_tables(
            [unchanged_cells, refined_df.toArrow()], promote_options="default"
        )
        if histogram["weight"].to_numpy().sum() != cells.weight.sum():
            raise RuntimeError("the input changed while it was being clustered")
