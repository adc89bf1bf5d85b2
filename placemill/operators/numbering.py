"""Row numbers and running sums that don't require a whole group to fit in one task.

An ordered window partitioned by a key sends all of that key's rows to one task. These operators
instead split the table into ordered partitions, regardless of key boundaries. A row's running sum
is then the sum within its partition plus the totals of the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from placemill.functions.columns import ColumnOrName, as_column
from placemill.operators.ordering import sort_within_groups
from placemill.operators.small_tables import skew_safe_join
from placemill.storage.workspace import materialize

# Integer keys are bucketed into two levels of blocks with these bit widths. That leaves 26 bits, so
# no window has more than 2**26 rows even if the keys span the full 64-bit range.
_BLOCK_BITS = (14, 24)

_FILE_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")
_PART_NUMBER_REGEX = r"^\d+$|(?<=^part-)\d+|(?<=[-.]c)\d+(?=\.)"


def cumulative_sums(
    df: DataFrame, key: str, measures: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute cumulative sums per group and value of the integer ``key``, which must not be null.

    Each of the ``measures`` is summed per key as ``<name>``, up to and including the key as
    ``running_<name>``, and over the whole group as ``total_<name>``. Partitions are derived from
    the key's bits, so nothing is sampled or materialized.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise TypeError(
            f"{key} must hold integers; for any other order use running_totals"
        )
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return _with_cumulative_sums(
        df.groupBy(*by, key).agg(*sums), key, list(measures), by, _BLOCK_BITS
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, for any sort order.

    For every bigint or double column in ``sums`` this also adds ``running_<name>``, the sum up to
    and including the row. The table is shuffled once, into a sorted scratch copy. That pins the
    sampled range bounds, so a retried task sees the same partitions.
    """
    sorted_df = sort_within_groups(df, by, order_by)
    materialized = materialize(
        _with_partition_running_sums(sorted_df, sums) if sums else sorted_df, "sorted"
    )
    return _apply_partition_offsets(materialized, *_FILE_POSITION_COLUMNS, by, sums)


def with_positions(sorted_scan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 1-based ``position`` within its group to a sorted Parquet table.

    ``sorted_scan`` must be a direct scan of files written from ``sort_rows``, with each group's
    rows contiguous.
    """
    return _apply_partition_offsets(sorted_scan, *_FILE_POSITION_COLUMNS, by, ())


def number_rows(checkpointed: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a checkpoint, whose row order is stable across reads."""
    return _apply_partition_offsets(
        checkpointed, spark_partition_id(), monotonically_increasing_id(), (), ()
    )


def _with_partition_running_sums(
    sorted_df: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Add ``running_<name>`` within each partition, avoiding a window's extra shuffle and sort."""

    def append_running_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(sums, 0)
        for batch in batches:
            for name in sums:
                running = pc.cumulative_sum_checked(
                    batch[name].fill_null(0), start=totals[name]
                )
                batch, totals[name] = (
                    batch.append_column(f"running_{name}", running),
                    running[-1],
                )
            yield batch

    schema = sorted_df.withColumns(
        {f"running_{name}": col(name) for name in sums}
    ).schema
    return sorted_df.mapInArrow(append_running_sums, schema.toNullable())


def _apply_partition_offsets(
    df: DataFrame,
    partition_id: ColumnOrName,
    row_index: ColumnOrName,
    by: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Convert partition-local gapless row indexes and running sums to per-group values."""
    indexed = df.select(
        "*",
        as_column(partition_id).alias("_piece"),
        as_column(row_index).alias("position"),
    )
    increments = {"position": lit(1)} | {
        f"running_{name}": zeroifnull(name) for name in sums
    }
    # This window runs over one row per partition of the group. Sort numerically: a file name holds
    # the task number and the file number within the task, and either can exceed its zero padding.
    part_numbers = regexp_extract_all(
        col("_piece").cast("string"), lit(_PART_NUMBER_REGEX), 0
    )
    running_window = Window.partitionBy(*by).orderBy(part_numbers.cast("array<int>"))
    # Each offset is the per-group value minus the local value at the group's last row in a partition.
    offsets = [
        (F.sum(F.sum(increment)).over(running_window) - max_by(name, "position")).alias(
            f"_{name}"
        )
        for name, increment in increments.items()
    ]
    join_keys = [*by, "_piece"]
    return (
        skew_safe_join(indexed, indexed.groupBy(*join_keys).agg(*offsets), join_keys)
        .withColumns({name: col(name) + col(f"_{name}") for name in increments})
        .select(*df.columns, "position")
    )


def _with_cumulative_sums(
    sums: DataFrame,
    key: str,
    names: Sequence[str],
    by: Sequence[str],
    block_bits: Sequence[int],
) -> DataFrame:
    """Add the running and total sums to a table with one row per group and key."""
    if not block_bits:
        group_window = Window.partitionBy(*by)
        return sums.select(
            "*",
            *[
                F.sum(name).over(group_window.orderBy(key)).alias(f"running_{name}")
                for name in names
            ],
            *[F.sum(name).over(group_window).alias(f"total_{name}") for name in names],
        )
    block = shiftright(key, block_bits[0])
    block_sums = sums.groupBy(*by, block.alias(key)).agg(
        *[F.sum(name).alias(name) for name in names]
    )
    # Each block gets a null-key row, which sorts first and holds the sum of the preceding blocks.
    block_offsets = _with_cumulative_sums(
        block_sums, key, names, by, block_bits[1:]
    ).select(
        *by,
        col(key).alias("_block"),
        *[(col(f"running_{name}") - col(name)).alias(name) for name in names],
        *[f"total_{name}" for name in names],
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(key)
    return (
        sums.withColumn("_block", block)
        .unionByName(block_offsets, allowMissingColumns=True)
        .select(
            *sums.columns,
            *[
                F.sum(name).over(block_window).alias(f"running_{name}")
                for name in names
            ],
            *[
                first(f"total_{name}").over(block_window).alias(f"total_{name}")
                for name in names
            ],
        )
        .filter(col(key).isNotNull())
    )
