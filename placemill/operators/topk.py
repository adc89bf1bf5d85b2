"""Top-k selection, globally or per group."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from placemill.functions.buckets import magnitude_cell
from placemill.functions.columns import ColumnOrName
from placemill.functions.validity import has_name
from placemill.operators.cleaning import filter_valid
from placemill.operators.numbering import running_totals
from placemill.operators.ordering import coalesce_for_summary
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure

# Maximum rows to collect in one task. A larger k falls back to a range-partitioned sort.
MAX_HEAP_ROWS = 1_000_000
# Overfetch factor: look for k distinct rows in the top _SURPLUS * k before trying the whole table.
_SURPLUS = 4


def top_k_rows(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows using a bounded heap per task, or no rows if ``k`` is below 1."""
    if k > MAX_HEAP_ROWS:
        return top_k_per_group(df, order, k).drop("rank")
    return coalesce_for_summary(df).orderBy(*order).limit(max(k, 0))


def top_k_per_group(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` rows with a leading ``rank`` column, or none if ``k`` is below 1.

    Each task shuffles only its local top ``k`` per group. For grouped input, Spark applies this
    limit pushdown only for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k > MAX_HEAP_ROWS:
        numbered_df = running_totals(df, order, by).filter(col("position") <= k)
        return numbered_df.select(
            col("position").cast("int").alias("rank"), *df.columns
        )
    candidates = df if by else top_k_rows(df, order, k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return candidates.select(rank.alias("rank"), "*").filter(col("rank") <= k)


def ranked_top_k(
    df: DataFrame, value: str, name: str, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rank``, ``name`` and ``value`` for the ``k`` largest distinct (value, name) pairs.

    Only rows with a name and a value of at least 1 are included. Ties are broken by name
    descending, so ranks are unique.
    """
    pairs = filter_valid(df, value, "positive", name).select(*by, name, value)
    order = [desc(value), desc(name)]
    ranked_df = top_k_per_group(
        _distinct_top_k_candidates(pairs, value, order, k, by), order, k, by
    )
    return ranked_df.select(*by, "rank", name, value)


def top_k(df: DataFrame, value: str, name: str, k: int = 10) -> DataFrame:
    """Return the result of :func:`ranked_top_k` without the ``rank`` column."""
    return ranked_top_k(df, value, name, k).drop("rank")


def with_top_name(
    summary: DataFrame, df: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add to a per-group summary the maximum ``name`` among the rows that match its ``value``.

    Taking the maximum of value and name together would sort the whole table, because Spark can't
    hash-aggregate strings. Applying a semi join first means only each group's top rows are sorted.
    """
    summary = checkpoint_and_measure(summary)
    top_values = replace(summary, table=summary.table.select(*by, value))
    top_rows = skew_safe_join(
        df.filter(has_name(name)).select(*by, value, name),
        top_values,
        [*by, value],
        "semi",
    )
    return summary.table.join(
        top_rows.groupBy(*by).agg(F.max(name).alias(name)), list(by), "left"
    )


def _distinct_top_k_candidates(
    df: DataFrame, value: str, order: Sequence[ColumnOrName], k: int, by: Sequence[str]
) -> DataFrame:
    """Return a deduplicated superset of each group's top ``k`` rows, without a full shuffle.

    For ungrouped input, the overfetched top rows nearly always contain ``k`` distinct ones, so one
    scan is enough. Otherwise a scan finds each group's ``k`` highest non-empty value buckets. These
    contain at least ``k`` distinct rows, so the rest can be filtered out before the shuffle.
    """
    if not by:
        top_rows = checkpoint_and_measure(
            top_k_rows(df, order, _SURPLUS * k).distinct()
        )
        if top_rows.rows >= k:
            return top_rows.table
    bucket_key = [*by, "_cell"]
    bucketed_df = df.withColumn("_cell", magnitude_cell(value, resolution=2 * k))
    top_buckets = top_k_per_group(
        bucketed_df.select(bucket_key).distinct(), [desc("_cell")], k, by
    )
    return (
        skew_safe_join(bucketed_df, top_buckets.select(bucket_key), bucket_key, "semi")
        .drop("_cell")
        .distinct()
    )
