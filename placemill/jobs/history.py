"""History table (SCD Type 2) that stores every version of each city record."""

import re
from bisect import bisect
from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    lit,
    spark_partition_id,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from placemill.operators.history import (
    to_initial_versions,
    versions_as_of,
    with_validity_periods,
)
from placemill.operators.membership import split_by_membership
from placemill.operators.small_tables import checkpoint_and_measure
from placemill.storage.files import join_path, read_parquet
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import materialize, scratch_scope

# Average number of records per ID range. A range is the smallest unit that a merge rewrites.
RECORDS_PER_RANGE = 1_000_000
RANGE_COLUMN = "id_range"
# Rows are written without a shuffle unless the average file count per range would exceed this.
MAX_FILES_PER_RANGE = 12

_DELETIONS_PREFIX = "_deletions"
_MIN_ROW_ID = -(2**63)


class HistoryTable:
    """Every version of each record, with its validity period from ``valid_from`` to ``valid_to``.

    The path is readable as a table, range-partitioned by ``row_id``. A merge reads and rewrites
    only the ranges that contain updates. A range starts at every ID whose hash is divisible by
    ``range_records``, so ranges stay roughly balanced however IDs are distributed or added. Within
    a range, only updated records are shuffled and the rest are copied.

    Deletions are retained as hidden tombstones because they still close the validity periods of
    late-arriving updates. Versions and tombstones are published together, so an interrupted merge
    is safe to retry. Out-of-order and duplicate updates do not affect the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        range_records: int = RECORDS_PER_RANGE,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.range_records = range_records
        self.store = PublishedFolder(spark, path, keep_versions)

    def read(self) -> DataFrame:
        """Return ``row_id``, ``update_id``, ``valid_from``, ``valid_to`` and the data columns."""
        return self.store.read(self._schema()).drop(RANGE_COLUMN)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot as of ``timestamp``, with the ``update_id`` that produced each row.

        Updates apply from their effective time, regardless of when they were merged.
        """
        return versions_as_of(self.read(), timestamp).drop("valid_from", "valid_to")

    def begin(self, snapshot_df: DataFrame) -> None:
        """Store a snapshot as the initial versions, unless the history is already initialized."""
        if not self.store.current().paths:
            range_starts, max_files = self._range_starts(snapshot_df)
            versions_df = _with_id_range(to_initial_versions(snapshot_df), range_starts)
            self._publish(
                {
                    "": _rebalance_if_fragmented(
                        versions_df, max_files, len(range_starts) + 1
                    )
                },
                replaced=[],
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Merge updates, recomputing validity periods only for the affected records."""
        range_by_file = {
            name: _parse_range_start(name)
            for name in self.store.settled().shown_names()
        }
        range_starts = set(range_by_file.values())
        with scratch_scope(self.spark):
            updated_ids = checkpoint_and_measure(updates_df.select("row_id").distinct())
            affected_ranges = updated_ids.table.select(
                _find_range_start(range_starts)
            ).distinct()
            affected_ranges = {start for (start,) in affected_ranges.collect()}
            replaced = [
                name
                for name, start in range_by_file.items()
                if start in affected_ranges
            ]
            existing_df = self._read_files(replaced, False).union(
                self._read_files(replaced, True)
            )

            affected_df, unchanged_df = split_by_membership(existing_df, updated_ids)
            affected_df = affected_df.drop("valid_to")
            incoming_df = updates_df.withColumnRenamed(
                "changed_at", "valid_from"
            ).select(affected_df.columns)
            recomputed_df = materialize(
                with_validity_periods(affected_df.union(incoming_df)), "periods"
            )

            new_starts, _ = self._range_starts(updated_ids.table)
            range_starts, parts = affected_ranges | new_starts, {}
            for part in ("", _DELETIONS_PREFIX):
                belongs_to_part = col("is_deleted") == bool(part)
                copied_df, updated_df = (
                    _with_id_range(
                        df.filter(belongs_to_part).drop("is_deleted"), range_starts
                    )
                    for df in (unchanged_df, recomputed_df)
                )
                num_files = len(_filter_files_by_deletion(replaced, bool(part)))
                parts[part] = _rebalance_if_fragmented(
                    copied_df, num_files, len(affected_ranges)
                ).unionByName(_rebalance_by_range(updated_df))
            self._publish(parts, replaced)

    def _schema(self) -> StructType:
        metadata = self.store.current().facts
        if "schema" not in metadata:
            raise FileNotFoundError(f"no history has begun in {self.store.root}")
        return StructType.fromJson(metadata["schema"])

    def _read_files(self, file_names: Iterable[str], is_deleted: bool) -> DataFrame:
        paths = [
            join_path(self.store.root, name)
            for name in _filter_files_by_deletion(file_names, is_deleted)
        ]
        df = read_parquet(self.spark, self._schema(), *paths)
        return df.withColumn("is_deleted", lit(is_deleted))

    def _range_starts(self, records_df: DataFrame) -> tuple[set[int], int]:
        """Return the range start IDs and an upper bound on the files written without a shuffle.

        Each task writes at most one file per range spanned by its minimum and maximum IDs.
        """
        row_id = coalesce(col("row_id").cast("bigint"), lit(_MIN_ROW_ID))
        start_id = when(xxhash64(row_id) % self.range_records == 0, row_id)
        by_partition = records_df.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(
            collect_set(start_id), F.min(row_id), F.max(row_id)
        ).collect()
        starts = sorted(
            {
                start
                for _, partition_starts, _, _ in partition_stats
                for start in partition_starts
            }
        )
        max_files = sum(
            bisect(starts, max_id) - bisect(starts, min_id) + 1
            for *_, min_id, max_id in partition_stats
        )
        return set(starts), max_files

    def _publish(self, parts: dict[str, DataFrame], replaced: Collection[str]) -> None:
        schema = parts[""].drop(RANGE_COLUMN).schema
        with self.store.replacement(
            only=replaced, schema=schema.jsonValue()
        ) as version_dir:
            for part, df in parts.items():
                df.write.partitionBy(RANGE_COLUMN).parquet(join_path(version_dir, part))


def _with_id_range(df: DataFrame, range_starts: set[int]) -> DataFrame:
    return df.withColumn(RANGE_COLUMN, _find_range_start(range_starts))


def _rebalance_by_range(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", RANGE_COLUMN)


def _rebalance_if_fragmented(
    df: DataFrame, expected_files: int, expected_ranges: int
) -> DataFrame:
    """Rebalance by range only if the ranges are spread over too many Spark partitions.

    Counting the partitions requires a scan, which is skipped when few files per range are expected.
    """
    if expected_files <= MAX_FILES_PER_RANGE * expected_ranges:
        return df
    output_files_df = df.select(RANGE_COLUMN, spark_partition_id()).distinct()
    num_files, num_ranges = output_files_df.agg(
        count("*"), count_distinct(RANGE_COLUMN)
    ).collect()[0]
    return (
        _rebalance_by_range(df) if num_files > MAX_FILES_PER_RANGE * num_ranges else df
    )


def _filter_files_by_deletion(file_names: Iterable[str], is_deleted: bool) -> list[str]:
    return [
        name for name in file_names if name.startswith(_DELETIONS_PREFIX) == is_deleted
    ]


def _parse_range_start(file_name: str) -> int:
    return int(re.search(rf"{RANGE_COLUMN}=(-?[0-9]+)/", file_name)[1])


def _find_range_start(range_starts: set[int]) -> Column:
    """Return the largest range start less than or equal to ``row_id``, using binary search."""
    sorted_starts = sorted({_MIN_ROW_ID, *range_starts})
    starts_array = split(lit(",".join(map(str, sorted_starts))), ",").cast(
        "array<bigint>"
    )
    strides = array(
        *[lit(1 << bit) for bit in reversed(range(len(sorted_starts).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(starts_array, index + stride) <= col("row_id"), index + stride
        ).otherwise(index)

    return get(starts_array, aggregate(strides, lit(0), advance))
