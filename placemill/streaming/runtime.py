"""Shared sinks and state store settings for starting streaming queries."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placemill.storage.files import join_path, read_parquet
from placemill.storage.summaries import SummaryFolder
from placemill.storage.versions import Version, VersionedFolder

# A stream retains this many of its own versions so that in-flight reads can finish.
KEEP_VERSIONS = 10

# A few hundred counters, combined on the map side, don't need a state store per core.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# The number of state stores can't change after a stream first starts, but a cluster can scale out.
_MIN_CLUSTER_STATE_STORES = 200

_start_lock = threading.Lock()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query, and a function that reads its current result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, and return its result."""
        self.query.awaitTermination()
        return self.result()


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for per-message state, which would outgrow the heap.

    State is kept in RocksDB on the executors' disks, with about one store per core. Streaming
    partitions are not coalesced, so the high partition count that suits a batch job would mean
    opening and committing that many state stores.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_STATE_STORES
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.shuffle.partitions": str(
            min(max(sc.defaultParallelism, min_partitions), max_partitions)
        ),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # This metric would cost an extra lookup for every row written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def append_table(
    df: DataFrame,
    output: str,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> RunningStream:
    """Append a stream to a Parquet table with exactly-once semantics."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", output)
    query = _start(spark, writer, output, interval, settings)
    return RunningStream(query, lambda: read_parquet(spark, df.schema, output))


def publish_aggregate(
    agg_df: DataFrame, output: str, interval: str | None, settings: Mapping[str, str]
) -> RunningStream:
    """Publish the complete result of a streaming aggregation after every micro-batch."""
    store = SummaryFolder(agg_df.sparkSession, output, KEEP_VERSIONS)

    def publish_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        store.replace(snapshot, batch=batch_id)

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(publish_snapshot)
    query = _start(agg_df.sparkSession, writer, output, interval, settings)
    return RunningStream(query, lambda: store.read(agg_df.schema))


def fold_summary(
    df: DataFrame,
    output: str,
    schema: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    interval: str | None,
    settings: Mapping[str, str] | None = None,
    initial: DataFrame | None = None,
) -> RunningStream:
    """Merge each micro-batch into a published summary exactly once.

    ``merge_fn`` takes the batch and the current summary, and returns the updated summary. The
    summary starts as ``initial``, or empty if that is not given.
    """
    store = SummaryFolder(df.sparkSession, output, KEEP_VERSIONS)

    def commit_batch(batch_df: DataFrame, batch_id: int, previous: Version) -> None:
        summary = (
            store.read(schema, previous)
            if previous.paths or initial is None
            else initial
        )
        store.replace(merge_fn(batch_df, summary), batch=batch_id)

    writer = _foreach_batch_idempotent(df, store.settled, commit_batch)
    query = _start(df.sparkSession, writer, output, interval, settings)
    return RunningStream(query, lambda: store.read(schema))


def fold_batches(
    df: DataFrame,
    store: VersionedFolder,
    merge_fn: Callable[[DataFrame, Version], list[str]],
    interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch exactly once into stored state that is too large to fully rewrite.

    ``merge_fn`` takes the batch and the current version, and returns the next version's folders.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int, previous: Version) -> None:
        store.commit(previous, merge_fn(batch_df, previous), batch=batch_id)
        store.prune_own(KEEP_VERSIONS)

    writer = _foreach_batch_idempotent(df, store.current, commit_batch)
    return _start(df.sparkSession, writer, store.root, interval, None)


def _foreach_batch_idempotent(
    df: DataFrame,
    current: Callable[[], Version],
    commit_fn: Callable[[DataFrame, int, Version], None],
) -> DataStreamWriter:
    """Call ``commit_fn`` for each micro-batch, skipping a committed one replayed after a restart.

    Replays are detected by batch id, which ``commit_fn`` must commit as ``facts["batch"]``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = current()
        last_batch_id = previous.facts.get("batch", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint is at batch {batch_id}, but the output at {last_batch_id}"
            )
        if batch_id > last_batch_id:
            commit_fn(batch_df, batch_id, previous)
        else:
            # Spark's state store only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return df.writeStream.foreachBatch(process_batch)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval: str | None,
    settings: Mapping[str, str] | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", join_path(output, "_checkpoint"))
    with _start_lock, _session_settings(spark, settings or {}):
        return writer.trigger(**trigger).start()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so it keeps them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
