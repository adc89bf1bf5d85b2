"""Streaming jobs over revisions, which can arrive out of order and more than once.

Arbitrarily late messages must be accepted, so there is no watermark: it would either drop late
messages or double-count late duplicates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    shiftright,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from placemill.functions.aggregates import population_metrics
from placemill.functions.buckets import integer_log10
from placemill.functions.times import MICROS_PER_DAY, utc_day
from placemill.operators.cleaning import filter_valid
from placemill.operators.clustering.assignment import assign_nearest
from placemill.operators.revisions import get_latest_revisions
from placemill.storage.files import escape_glob, join_path, read_parquet, size_in_bytes
from placemill.storage.summaries import SummaryFolder
from placemill.storage.versions import Version, VersionedFolder
from placemill.streaming.runtime import (
    RunningStream,
    append_table,
    fold_batches,
    fold_summary,
    large_state_settings,
    publish_aggregate,
)

HISTOGRAM_SCHEMA = "decade int, n bigint, total_pop bigint"

_DELTA_SCHEMA = "sign bigint, population bigint"
# Each state entry covers 1,024 ids and takes at most 32 KB.
_BLOCK_BITS = 10
_MIN_BIGINT = -(2**63)


class RevisionLog:
    """A log-structured Parquet store of each record's latest revision, including tombstones.

    Each batch adds a folder with its own latest revisions instead of rewriting all records. That
    folder is compacted with the most recent ones unless they are over twice its size. A log of n
    batches therefore has about log n folders, and each revision is rewritten about log n times.
    """

    def __init__(self, store: VersionedFolder, schema: StructType | str):
        self.store = store
        self.schema = schema

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read the revisions in ``folders``. A record can have one revision per folder."""
        return read_parquet(self.store.spark, self.schema, *folders)

    def add(self, folders: Sequence[str], batch_df: DataFrame) -> list[str]:
        """Write a batch's latest revisions, compact if needed, and return the log's folders."""
        older = list(folders)
        newest = [self.store.write(get_latest_revisions(batch_df))]
        total_size = size_in_bytes(self.store.spark, newest[0])
        while (
            older
            and (previous_size := size_in_bytes(self.store.spark, older[-1]))
            <= 2 * total_size
        ):
            newest.append(older.pop())
            total_size += previous_size
        if len(newest) > 1:
            newest = [self.store.write(get_latest_revisions(self.read(newest)))]
        return older + newest


def once_each(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``update_id``, however late the duplicates arrive.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a heavily
    duplicated message would skew one task. Each Arrow batch is therefore deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        ["update_id"]
    )


def start_labelling(
    updates: DataFrame, centers: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Append deduplicated revisions, each with its population's ``cluster`` in a stored model."""
    messages = (
        updates.where(~col("is_deleted"))
        .select("update_id", "row_id", "population")
        .transform(once_each)
    )
    labelled = assign_nearest(messages, "population", centers, how="left")
    labels = labelled.select("update_id", "row_id", "cluster")
    return append_table(
        labels, output, interval, large_state_settings(updates.sparkSession)
    )


def start_daily_stats(
    updates: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Publish message statistics per UTC change date, updating past days as late data arrives.

    ``n_late`` counts the messages sent more than 24 hours after the change.
    """
    changed_micros = unix_micros("changed_at")
    sent_micros = unix_micros("sent_at")
    daily_stats = (
        updates.where(changed_micros.isNotNull())
        .select(
            "update_id",
            "is_deleted",
            date_from_unix_date(utc_day("changed_at").cast("int")).alias("change_date"),
            (sent_micros - changed_micros > MICROS_PER_DAY).alias("late"),
            when(~col("is_deleted"), col("population")).alias("population"),
        )
        .transform(once_each)
        .groupBy("change_date")
        .agg(
            count("*").alias("n_updates"),
            count_if("is_deleted").alias("n_deleted"),
            count_if("late").alias("n_late"),
            *population_metrics("population"),
        )
    )
    return publish_aggregate(
        daily_stats, output, interval, large_state_settings(updates.sparkSession)
    )


def start_latest_state(
    updates: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Upsert revisions and deletions into a stored table; read it with :func:`read_latest_state`.

    Deletions are stored as tombstones, so that an older message can't restore a deleted record.
    """
    store = VersionedFolder(updates.sparkSession, output)
    revision_log = RevisionLog(store, updates.schema)

    def upsert_batch(batch_df: DataFrame, previous: Version) -> list[str]:
        return revision_log.add(previous.paths, batch_df)

    query = fold_batches(updates, store, upsert_batch, interval)
    return RunningStream(
        query, lambda: read_latest_state(store.spark, output, updates.schema)
    )


def read_latest_state(
    spark: SparkSession, output: str, schema: StructType | None = None
) -> DataFrame:
    """Return the latest revision of each record, excluding deleted records."""
    store = VersionedFolder(spark, output)
    version = store.current()
    revisions = store.read(schema, version)
    latest = get_latest_revisions(revisions) if len(version.paths) > 1 else revisions
    return latest.where(~col("is_deleted")).drop("is_deleted")


def start_revised_histogram(
    updates: DataFrame, cities: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Publish record count and total population per power of ten, for ``cities`` with updates.

    Each record's latest revision is kept as keyed state, seeded once from a copy of ``cities``. A
    batch looks up only the records that it affects, subtracts them from their old buckets and adds
    them to their new ones. Cost therefore scales with batch size, and the table is never rescanned.
    """
    spark = updates.sparkSession
    seed_store = VersionedFolder(spark, join_path(output, "_checkpoint", "seed"))
    if not seed_store.current().paths:
        seed_store.replace(
            cities.selectExpr("bigint(row_id) row_id", "bigint(population) population")
        )
    seed_stream = spark.readStream.schema("row_id bigint, population bigint").parquet(
        escape_glob(seed_store.current_path())
    )
    # Seed rows sort before every message, even one with a null timestamp.
    changed_micros = coalesce(unix_micros("changed_at"), lit(_MIN_BIGINT + 1))
    new_population = when(~col("is_deleted"), col("population"))
    revisions = seed_stream.select(
        "row_id", lit(_MIN_BIGINT), lit(0), zeroifnull("population")
    ).union(
        updates.select(
            "row_id", changed_micros, "update_id", zeroifnull(new_population)
        )
    )

    def apply_deltas(deltas: DataFrame, histogram: DataFrame) -> DataFrame:
        return _sum_histogram_deltas(histogram.union(_to_histogram_deltas(deltas)))

    settings = large_state_settings(spark)
    return fold_summary(
        _compute_population_deltas(revisions),
        output,
        HISTOGRAM_SCHEMA,
        apply_deltas,
        interval,
        settings,
    )


def read_revised_histogram(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest histogram published by :func:`start_revised_histogram`."""
    return SummaryFolder(spark, output).read(HISTOGRAM_SCHEMA)


def _compute_population_deltas(revisions: DataFrame) -> DataFrame:
    """Emit each changed record's old ``population`` (``sign`` -1) and its new one (``sign`` 1).

    ``revisions`` has four bigint columns: the record id, two ordering keys, and the population.
    Records with adjacent ids share a state entry, which avoids most calls into Python.
    """
    revisions = revisions.toDF("row_id", "changed", "update_id", "population")

    def get_latest_mask(rows: np.ndarray) -> np.ndarray:
        order = np.lexsort(rows.T[::-1])
        is_last = np.ones(len(rows), bool)
        is_last[order[:-1]] = np.diff(rows[order, 0]) != 0
        return is_last

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (batch[get_latest_mask(batch.to_numpy())] for batch in batches)

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_rows = np.frombuffer(
            state.get[0] if state.exists else b"", np.int64
        ).reshape(-1, 4)
        for batch in batches:
            rows = np.vstack([state_rows, batch.to_numpy()[:, :4]])
            is_latest = get_latest_mask(rows)
            signs = is_latest.astype(int) - (np.arange(len(rows)) < len(state_rows))
            state_rows = rows[is_latest]
            state.update((state_rows.tobytes(),))
            yield pd.DataFrame(
                {"sign": signs[signs != 0], "population": rows[signs != 0, 3]}
            )

    return (
        revisions.mapInPandas(deduplicate_batches, revisions.schema.toNullable())
        .withColumn("block", shiftright("row_id", _BLOCK_BITS))
        .groupBy("block")
        .applyInPandasWithState(
            update_state, _DELTA_SCHEMA, "winners binary", "append", "NoTimeout"
        )
    )


def _to_histogram_deltas(population_deltas: DataFrame) -> DataFrame:
    return filter_valid(population_deltas, "population").select(
        integer_log10("population").alias("decade"),
        col("sign").cast("bigint").alias("n"),
        (col("sign") * col("population")).alias("total_pop"),
    )


def _sum_histogram_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("decade")
        .agg(F.sum("n").alias("n"), F.sum("total_pop").alias("total_pop"))
        .where(col("n") > 0)
    )
