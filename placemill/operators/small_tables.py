"""Joins against tables that may or may not be small enough to broadcast.

Spark's size estimates use compressed bytes and assume an aggregate is as large as its input, so
the right side is materialized and measured first. If it is within the limit, it is broadcast.
Otherwise both sides are shuffled and hot keys are salted.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from placemill.storage.workspace import checkpoint, materialize

BROADCAST_LIMIT_CONFIG_KEY = "spark.placemill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# Per-row overhead in a broadcast hash table: lengths, null bits and a pointer.
_ROW_OVERHEAD_BYTES = 32
# The hash table doubles when half full, so each row takes up to four 16-byte slots.
_SLOT_BYTES = 64
# Rows are aligned to words of this size.
_WORD_BYTES = 8
# Hot keys are detected by counting rows in this many hash buckets.
_KEY_BUCKETS = 65_536
# Salts hash to arbitrary partitions, so the load only balances with several salts per task.
_SALTS_PER_TASK = 4
# Bounds on the salt count for streams, where every key is salted and the whole right side is
# replicated per salt. The count lets a key with a third of the rows use a third of the cores.
_STREAM_SALT_RANGE = 16, 1024
# Maximum number of literals in an IN filter.
_MAX_IN_FILTER_VALUES = 1000


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count and the size of each column."""

    table: DataFrame
    rows: int
    column_bytes: Mapping[str, int]

    @property
    def size_in_bytes(self) -> int:
        """The estimated in-memory size of the rows."""
        return self.rows * _ROW_OVERHEAD_BYTES + sum(self.column_bytes.values())

    @property
    def is_small(self) -> bool:
        """Whether the rows are within :func:`get_broadcast_limit`. For joins, see :meth:`fits`."""
        return self.size_in_bytes <= get_broadcast_limit(self.table.sparkSession)

    def hashed_bytes(self, keys: Sequence[str] | None = None) -> int:
        """Return an upper bound on the size of a hash table on ``keys`` (default: all columns).

        The hash table stores a second copy of each key, plus a flag for null-safe matching.
        """
        key_cols = {key.lower() for key in keys or self.column_bytes}
        key_sizes = [
            size for name, size in self.column_bytes.items() if name.lower() in key_cols
        ]
        return (
            self.size_in_bytes
            + sum(key_sizes)
            + self.rows * (_SLOT_BYTES + _WORD_BYTES * len(key_cols))
        )

    def fits(self, keys: Sequence[str] | None = None) -> bool:
        """Return whether a hash table on ``keys`` is within :func:`get_broadcast_limit`."""
        return self.hashed_bytes(keys) <= get_broadcast_limit(self.table.sparkSession)

    def for_join(self, keys: Sequence[str] | None = None) -> DataFrame:
        """Return the table with a broadcast hint if it :meth:`fits`, else a sort-merge hint."""
        return self.table.hint("broadcast" if self.fits(keys) else "merge")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, at which a derived table is broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_CONFIG_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a fitted model, that can be read without a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def checkpoint_and_measure(df: DataFrame) -> MeasuredTable:
    """Checkpoint a DataFrame, counting its rows and bytes in the same pass."""
    return _materialize_and_measure(df, checkpoint)


def write_and_measure(df: DataFrame, label: str) -> MeasuredTable:
    """Like :func:`checkpoint_and_measure`, but write a scratch table, using much less disk."""
    return _materialize_and_measure(
        df, lambda observed_df: materialize(observed_df, label)
    )


def _materialize_and_measure(
    df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
) -> MeasuredTable:
    observation = Observation()
    size_aggs = {
        f"bytes_{i}": zeroifnull(F.sum(_estimate_bytes(df[field.name], field.dataType)))
        for i, field in enumerate(df.schema)
    }
    metric_aggs = [
        agg.alias(name) for name, agg in ({"rows": count("*")} | size_aggs).items()
    ]
    materialized_df = materialize_fn(df.observe(observation, *metric_aggs))
    metrics = observation.get
    return MeasuredTable(
        materialized_df,
        metrics["rows"],
        dict(zip(df.columns, map(metrics.get, size_aggs))),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit. For skew, see :func:`skew_safe_join`."""
    return checkpoint_and_measure(df).for_join()


def skew_safe_join(
    df: DataFrame,
    right: DataFrame | MeasuredTable,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left``, ``semi`` or ``anti`` join where ``df`` may have hot keys.

    Keys are compared null-safely, and ``where`` is an additional join condition. The non-key
    columns of ``right`` follow the columns of ``df``.
    """
    measured = (
        right if isinstance(right, MeasuredTable) else checkpoint_and_measure(right)
    )
    if measured.fits(keys):
        return _null_safe_join(df, measured.for_join(keys), keys, how, where)
    if df.isStreaming:
        salted_df, replicated_df = _salt_all_keys(df, measured.table)
    else:
        salted_df, replicated_df = _salt_hot_keys(df, measured.table, keys)
    return _null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how, where
    ).drop("_salt")


def filter_by_keys(df: DataFrame, key_table: MeasuredTable) -> DataFrame:
    """Keep the rows whose key is in ``key_table``, a single-column table without nulls.

    A short key list becomes an IN filter, which lets the scan skip whole files and row groups.
    """
    (key,) = key_table.table.columns
    if key_table.rows > _MAX_IN_FILTER_VALUES or not key_table.is_small:
        return skew_safe_join(df, key_table, [key], "semi")
    return df.where(col(key).isin([row[key] for row in key_table.table.collect()]))


def _null_safe_join(
    df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_attached_{i}" for i, key in enumerate(keys)}
    keys_match = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    )
    join_condition = keys_match if where is None else keys_match & where
    return df.join(right_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _salt_all_keys(df: DataFrame, right_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Streaming variant of :func:`_salt_hot_keys`, since keys can't be counted in advance."""
    min_salts, max_salts = _STREAM_SALT_RANGE
    num_salts = min(
        max(df.sparkSession.sparkContext.defaultParallelism // 3, min_salts), max_salts
    )
    return (
        df.withColumn("_salt", spark_partition_id() % num_salts),
        right_df.withColumn("_salt", explode(sequence(lit(0), lit(num_salts - 1)))),
    )


def _salt_hot_keys(
    df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt each key of ``df`` in proportion to its frequency, and replicate ``right_df`` to match.

    AQE skew handling is not enough: it relies on compressed sizes, and duplicate rows compress to
    almost nothing. The salt is derived from the input partition id, so it is stable across retries.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy())
    hot_buckets_df = checkpoint(
        df.groupBy(bucket.alias("_bucket"))
        .count()
        .select(
            "_bucket",
            floor(row_fraction * (num_partitions * _SALTS_PER_TASK)).alias("_salts"),
        )
        .where(col("_salts") > 1)
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: there is at most one row of two numbers per bucket.
        bucketed_df = input_df.withColumn("_bucket", bucket).join(
            broadcast(hot_buckets_df), "_bucket", "left"
        )
        return bucketed_df.select(*input_df.columns, salt.alias("_salt"))

    type_aligned_df = right_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    return (
        with_salt(df, spark_partition_id() % num_salts),
        with_salt(type_aligned_df, explode(sequence(lit(0), num_salts - 1))),
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: one word plus any word-aligned variable-length content."""
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = (octet_length(value) + _WORD_BYTES - 1).bitwiseAND(-_WORD_BYTES)
    elif isinstance(data_type, StructType):
        content_bytes = (
            reduce(
                add,
                [
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ],
            )
            + _WORD_BYTES
        )
    elif isinstance(data_type, ArrayType):
        header_bytes = lit(2 * _WORD_BYTES).cast("bigint")
        content_bytes = aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
    else:
        content_bytes = lit(0)
    return coalesce(content_bytes, lit(0)).cast("bigint") + _WORD_BYTES
