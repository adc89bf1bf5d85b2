"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import math
import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from placemill.plans import streams_sql
from placemill.sources import tables
from placemill.sources.tables import (
    SCHEMAS,
    open_table,
    read_model,
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from placemill.sources.text import read_line_stream
from placemill.storage.versions import VersionedFolder
from placemill.streaming import cities, revisions
from tests import gazetteers
from tests.comparison import assert_same_table, run_sql
from tests.gazetteers import CITY_LINES
from tests.helpers import part_files, rows, write_text

# Job name -> (source table, start function, static side input, reference SQL for the final result).
APPEND_JOBS = {
    "clean": (
        "city_lines",
        cities.start_cleaning,
        None,
        streams_sql.STREAM_CLEAN_CITIES,
    ),
    "lookup": (
        "cities",
        cities.start_region_lookup,
        "regions",
        streams_sql.STREAM_REGION_LOOKUP,
    ),
    "label": (
        "city_updates",
        revisions.start_labelling,
        "centers",
        streams_sql.STREAM_LABEL_CLUSTERS,
    ),
}
SNAPSHOT_JOBS = {
    "histogram": (
        "city_lines",
        cities.start_log_histogram,
        None,
        streams_sql.STREAM_LOG_HISTOGRAM,
    ),
    "counts": (
        "cities",
        cities.start_quality_counters,
        None,
        streams_sql.STREAM_QUALITY_COUNTERS,
    ),
    "top": ("cities", cities.start_top_cities, None, streams_sql.STREAM_TOP_CITIES),
    "daily": (
        "city_updates",
        revisions.start_daily_stats,
        None,
        streams_sql.STREAM_DAILY_UPDATE_STATS,
    ),
    "latest": (
        "city_updates",
        revisions.start_latest_state,
        None,
        streams_sql.STREAM_LATEST_CITY_STATE,
    ),
    "revised": (
        "city_updates",
        revisions.start_revised_histogram,
        "cities",
        streams_sql.STREAM_REVISED_HISTOGRAM,
    ),
}


class FileFeeder:
    """Feeds the part files of a gazetteer table to a streaming job, one per micro-batch."""

    def __init__(self, spark, folder, scratch_dir, job):
        self.table, self.start, side_input, self.statement = (
            APPEND_JOBS | SNAPSHOT_JOBS
        )[job]
        self.spark, self.folder = spark, folder
        self.inbox = scratch_dir / "inbox"
        self.output = scratch_dir / "output"
        self.waiting = part_files(table_path(folder, self.table))
        random.Random(job).shuffle(self.waiting)
        self.inbox.mkdir()
        self.sides = (
            {side_input: read_table(spark, folder, side_input)} if side_input else {}
        )
        if side_input == "centers":
            self.sides[side_input] = read_model(spark, folder, "coarse")

    def deliver(self, count):
        for _ in range(count):
            shutil.copy(self.waiting.pop(), self.inbox)

    def run(self):
        stream = stream_parquet(
            self.spark, str(self.inbox), SCHEMAS[self.table], files_per_batch=1
        )
        return self.start(stream, output=str(self.output), **self.sides).finish()

    def assert_complete(self):
        expected = run_sql(self.statement, self.folder)
        assert_same_table(self.run().select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("job", APPEND_JOBS)
def test_replayed_batch_is_not_appended_twice(spark, awkward, tmp_path, job):
    feeder = FileFeeder(spark, awkward, tmp_path, job)
    feeder.deliver(2)
    feeder.run()
    # Simulate a crash after the second batch is written but before its checkpoint commit.
    for commit_file in feeder.output.glob("_checkpoint/commits/*1*"):
        commit_file.unlink()
    feeder.deliver(1)
    feeder.assert_complete()


def test_region_lookup_matches_reference_above_broadcast_limit(
    spark, awkward, tmp_path, as_if_large
):
    records = stream_table(spark, awkward, "cities")
    regions = read_table(spark, awkward, "regions")
    enriched_df = cities.start_region_lookup(records, regions, str(tmp_path)).finish()
    assert_same_table(
        enriched_df.toArrow(), run_sql(streams_sql.STREAM_REGION_LOOKUP, awkward)
    )


@pytest.mark.parametrize("job", SNAPSHOT_JOBS)
def test_failures_before_and_after_commit_do_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, job
):
    original_commit = VersionedFolder.commit

    def fail_before_commit(*args, **kwargs):
        raise InterruptedError

    def fail_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    feeder = FileFeeder(spark, awkward, tmp_path, job)
    feeder.deliver(1)
    assert not feeder.run().isEmpty()
    feeder.deliver(2)
    for failing_commit in (fail_before_commit, fail_after_commit):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedFolder, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                feeder.run()
    feeder.assert_complete()
    if job != "latest":
        expected = run_sql(feeder.statement, awkward)
        assert_same_table(
            pq.read_table(feeder.output, columns=expected.column_names), expected
        )


def test_running_text_stream_publishes_as_lines_arrive(spark, tmp_path):
    original_conf = spark.conf.getAll
    write_text(tmp_path / "inbox" / "first", CITY_LINES[1])
    lines = read_line_stream(spark, str(tmp_path / "inbox"))
    stream_job = cities.start_log_histogram(
        lines, str(tmp_path / "out"), interval="100 milliseconds"
    )
    try:
        stream_job.query.processAllAvailable()
        earlier_snapshots = stream_job.result(), open_table(
            spark, str(tmp_path / "out" / "snapshot")
        )
        assert rows(stream_job.result()) == [(1000, 1, 1000, 1000, 1000)]
        Path(write_text(tmp_path / "second", CITY_LINES[4])).rename(
            tmp_path / "inbox" / "second"
        )
        stream_job.query.processAllAvailable()
        assert rows(stream_job.result()) == [(1000, 2, 550, 1000, 100)]
        assert rows(spark.read.parquet(str(tmp_path / "out"))) == [
            (1000, 2, 550, 1000, 100)
        ]
        assert list(map(rows, earlier_snapshots)) == [[(1000, 1, 1000, 1000, 1000)]] * 2
    finally:
        stream_job.query.stop()
    assert spark.conf.getAll == original_conf


def test_streamed_line_ids_are_stable_across_batch_sizes(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 900, "spark.sql.files.openCostInBytes": 1}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    for name in "ab":
        write_text(
            tmp_path / "inbox" / name, "".join(f",,,,{n},1,1\n" for n in range(1, 201))
        )

    def run_cleaning(files_per_batch):
        lines = read_line_stream(spark, str(tmp_path / "inbox"), files_per_batch)
        cleaned_df = cities.start_cleaning(
            lines, str(tmp_path / f"out{files_per_batch}")
        ).finish()
        return rows(cleaned_df.select("file_name", "line_id", "population"))

    cleaned_rows = run_cleaning(1)
    assert cleaned_rows == run_cleaning(2)
    assert len({line_id for _, line_id, _ in cleaned_rows}) == 400
    assert [population for _, _, population in cleaned_rows] == list(range(1, 201)) * 2


def write_populations(path, populations):
    records = [
        (0, "aa", "x", "X", "01", population, 0.0, 0.0) for population in populations
    ]
    gazetteers.write_rows(path, "cities", records)


def run_top_cities_stream(spark, input_dir, output, population):
    write_populations(input_dir / f"{population}.parquet", [population])
    records = stream_parquet(spark, str(input_dir), SCHEMAS["cities"])
    return cities.start_top_cities(records, output).finish()


def test_restart_publishes_committed_but_unpublished_snapshot(spark, tmp_path, output):
    original_commit = VersionedFolder.commit

    def fail_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    run_top_cities_stream(spark, tmp_path / "inbox", output, 5)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "commit", fail_after_commit)
        run_top_cities_stream(spark, tmp_path / "inbox", output, 7)
    assert rows(spark.read.parquet(output)) == [(1, "x", 5)]
    run_top_cities_stream(spark, tmp_path / "inbox", output, 7)
    assert rows(spark.read.parquet(output)) == [(1, "x", 7), (2, "x", 5)]


def test_missing_checkpoint_fails_stream_instead_of_skipping_input(
    spark, tmp_path, output
):
    for population in (5, 7):
        run_top_cities_stream(spark, tmp_path / "inbox", output, population)
    output_copy = str(tmp_path / "copy")
    shutil.copytree(output, output_copy, ignore=shutil.ignore_patterns("_checkpoint"))
    with pytest.raises(StreamingQueryException, match="checkpoint is at batch 0"):
        run_top_cities_stream(spark, tmp_path / "inbox", output_copy, 9)


@pytest.mark.parametrize(
    ("half_life", "center", "weight"), [(math.inf, 20, 3), (1, 25, 2), (1e-9, 40, 1)]
)
def test_centers_adapt_to_stream_with_half_life_decay(
    table, tmp_path, output, half_life, center, weight
):
    model = table("center double", [(0.0,), (1000.0,)])
    input_dir = tmp_path / "inbox"
    for batch_id, populations in enumerate([[8, 12, None], [40]]):
        write_populations(input_dir / f"{batch_id}.parquet", populations)
        adapted_centers = cities.start_center_adaptation(
            str(input_dir), model, output, 1, half_life
        ).finish()
    assert rows(adapted_centers) == [(0, 0, center, 3, weight), (1, 1000, 1000, 0, 0)]


def test_backlog_produces_same_centers_regardless_of_cluster_capacity(
    table, tmp_path, monkeypatch
):
    model = table("center double", [(0.0,), (100.0,)])
    input_dir = tmp_path / "inbox"
    results = []
    for file_index, populations in enumerate([[40], [48], [60], [70, 200]]):
        write_populations(input_dir / f"{file_index}.parquet", populations)
        os.utime(input_dir / f"{file_index}.parquet", (file_index, file_index))
    for bytes_per_core in (1, 1 << 30):
        monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", bytes_per_core)
        output = str(tmp_path / f"out{bytes_per_core}")
        stream_job = cities.start_center_adaptation(
            str(input_dir), model, output, 2, half_life=3
        )
        results.append(rows(stream_job.finish()))
    assert results == [[(0, 0, 58, 4, 3), (1, 100, 200, 1, 1)]] * 2


def test_later_revision_batches_do_not_rescan_base_table(
    spark, awkward, tmp_path, as_if_large
):
    feeder = FileFeeder(spark, awkward, tmp_path, "revised")
    feeder.deliver(3)
    updates = stream_parquet(
        spark, str(feeder.inbox), SCHEMAS[feeder.table], files_per_batch=1
    )
    stream_job = revisions.start_revised_histogram(
        updates, feeder.sides["cities"], str(feeder.output)
    )
    assert_same_table(stream_job.finish().toArrow(), run_sql(feeder.statement, awkward))
    assert [
        progress.sources[0].numInputRows for progress in stream_job.query.recentProgress
    ] == [600, 0, 0]


def test_revision_log_compacts_small_segments(spark, table, output):
    schema = "row_id bigint, update_id bigint, changed_at timestamp, is_deleted boolean"
    log = revisions.RevisionLog(VersionedFolder(spark, output), schema)
    segments = []
    for batch_id, size in enumerate([5000, 3, 3, 3, 3]):
        segments = log.add(
            segments, table(schema, [(i, batch_id, None, False) for i in range(size)])
        )
        first_segment = segments[0] if batch_id == 0 else first_segment
    assert len(segments) == 2 and segments[0] == first_segment
    assert rows(log.read(segments[1:]).select("row_id", "update_id")) == [
        (0, 4),
        (1, 4),
        (2, 4),
    ]
