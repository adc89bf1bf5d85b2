"""Sorting and repartitioning that don't require a whole group to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from placemill.functions.columns import ColumnOrName

# Enough for a few waves of tasks on a thousand executors.
MAX_SUMMARY_TASKS = 16_384


def sort_rows(
    df: DataFrame, by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort, so that rows are ordered both within and across partitions.

    Unlike ``orderBy``, this can split a heavily skewed sort key over several tasks. If
    ``num_partitions`` is omitted, Spark adapts the partition count to the data.
    """
    if num_partitions is not None and num_partitions < 1:
        raise ValueError(f"a sorted table takes at least 1 piece, not {num_partitions}")
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*by)
    )


def sort_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Make each key's rows contiguous and ordered. A hot key can span adjacent partitions."""
    return sort_rows(df, [*keys, *order_by])


def rebalance(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Repartition the rows evenly into ``num_partitions``, by default one per executor."""
    if num_partitions is None:
        num_partitions = int(df.sparkSession.conf.get("spark.executor.instances", "1"))
    return df.repartition(num_partitions)


def coalesce_for_summary(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_SUMMARY_TASKS`` partitions, without a shuffle.

    When each task reduces its rows to a heap, sketch or histogram, this bounds the number of
    partial summaries to merge, regardless of table size.
    """
    return df.coalesce(MAX_SUMMARY_TASKS)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Return the row count ``n`` of each non-empty ``partition``."""
    return (
        df.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(count("*").alias("n"))
    )


def assign_shards_round_robin(df: DataFrame, shards: int) -> DataFrame:
    """Add a 0-based ``shard`` round-robin within each task, balancing shards without a shuffle.

    The assignment depends on read order, so write the result before reusing it.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    row_counter = monotonically_increasing_id() + spark_partition_id()
    return df.withColumn("shard", pmod(row_counter, lit(shards)).cast("int"))
