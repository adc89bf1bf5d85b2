"""Hierarchical backoff models, which fall back to coarser groups where data is sparse.

A level is a list of grouping expressions; the first level is the coarsest. A model is a table with
the columns ``_level``, ``_group`` and ``_answer``. Groups are identified by a 64-bit hash, which
keeps the model compact and lets all levels share one broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from placemill.functions.columns import ColumnOrName
from placemill.operators.small_tables import MeasuredTable, skew_safe_join

Levels = Sequence[Sequence[ColumnOrName]]


def explode_levels(aggregates: DataFrame, levels: Levels) -> DataFrame:
    """Explode the finest-grained aggregates to one row per ``_level``, with its ``_group`` hash."""
    groups = [
        struct(lit(level).alias("_level"), _group(level, keys).alias("_group"))
        for level, keys in enumerate(levels)
    ]
    return aggregates.select("*", inline(array(*groups)))


def with_backoff_prediction(
    df: DataFrame,
    keys: Sequence[str],
    model: MeasuredTable,
    levels: Levels,
    combine: Callable[[list[Column]], Column],
) -> DataFrame:
    """Add a prediction by applying ``combine`` to each level's ``_answer`` (null if unmatched).

    The levels must depend only on ``keys``. If the model is too large to broadcast, the distinct
    keys are scored first, so that ``df`` is joined once rather than once per level.
    """
    can_broadcast = model.fits(["_group"])
    inputs = df if can_broadcast else df.select(*keys).distinct()
    joined = inputs
    answer_cols = [f"_answer_{level}" for level in range(len(levels))]
    for level, (level_keys, answer_col) in enumerate(zip(levels, answer_cols)):
        joined = (
            joined.withColumn("_group", _group(level, level_keys))
            .join(model.for_join(["_group"]), "_group", "left")
            .select(*joined.columns, col("_answer").alias(answer_col))
        )
    predictions = joined.select(
        *inputs.columns, combine([col(name) for name in answer_cols])
    )
    return predictions if can_broadcast else skew_safe_join(df, predictions, keys)


def _group(level: int, keys: Sequence[ColumnOrName]) -> Column:
    return xxhash64(lit(level), *keys)
