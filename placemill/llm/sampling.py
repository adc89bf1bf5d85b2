"""Deterministic, size-bounded sampling of training data for classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    crc32,
    create_map,
    get,
    lit,
    sort_array,
    xxhash64,
)

from placemill.functions.columns import ColumnOrName, as_column
from placemill.storage.workspace import materialize

MAX_LABELS = 10_000
# Approximate distinct counts have about 5% error, so this factor leaves an ample safety margin.
_OVERSAMPLING_FACTOR = 1.5


def in_fold(key: ColumnOrName, fold: int, folds: int) -> Column:
    """Check whether the key string's CRC-32 modulo ``folds`` equals ``fold``. False for null."""
    checksum = crc32(as_column(key).cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def sample_per_label(df: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per non-null label, or all if there are fewer.

    Rows are selected by a hash of their values, so the sample is independent of partitioning and
    duplicates count once. Only the sampled rows are shuffled.
    """
    if max_rows < 1:
        raise ValueError(f"a sample needs at least 1 row per label, not {max_rows}")
    sample_key = col("_draw")
    labelled = df.filter(col(label).isNotNull())
    labelled = labelled.withColumn("_draw", xxhash64(*df.columns) / 2.0**64 + 0.5)
    counts = labelled.groupBy(label).agg(approx_count_distinct(sample_key))
    counts = counts.orderBy(label).take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"{label} has over {MAX_LABELS} values, too many for a class label"
        )
    if not counts:
        return df.limit(0)

    sampled = labelled.filter(
        sample_key * _lookup_by_label(label, counts) <= _OVERSAMPLING_FACTOR * max_rows
    )
    sampled = materialize(sampled.distinct(), "sample")
    first_excluded_key = get(sort_array(collect_list(sample_key)), max_rows)
    thresholds = (
        sampled.groupBy(label).agg(coalesce(first_excluded_key, lit(2.0))).collect()
    )
    return sampled.filter(sample_key < _lookup_by_label(label, thresholds)).drop(
        "_draw"
    )


def _lookup_by_label(label: str, pairs: Sequence[Sequence]) -> Column:
    """Look up each row's label in a map built from ``(label, value)`` pairs."""
    return create_map(*[lit(item) for pair in pairs for item in pair])[col(label)]
