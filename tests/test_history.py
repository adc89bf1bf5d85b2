"""Histories, timelines and the linking of deliveries. The places are made up for the tests."""

import random
from datetime import date, datetime, timedelta, timezone
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, unix_seconds

from placemill.jobs.history import HistoryTable
from placemill.jobs.matching import link_records
from placemill.operators.history import daily_totals
from placemill.operators.matching import link_places
from placemill.operators.small_tables import BROADCAST_LIMIT_CONFIG_KEY
from placemill.sources.tables import SCHEMAS, open_table
from placemill.sources.text import scan_lines
from tests import brute_force
from tests.helpers import (
    counted_shuffles,
    get_file_mtimes,
    get_physical_plan,
    recorded_plans,
    rows,
    write_text,
)

CHANGE_FEED_SCHEMA = "row_id long, update_id long, changed_at timestamp, is_deleted boolean, g string, v long"
RECORD_SCHEMA = "row_id bigint, g string, v bigint"


def timestamp_at_hour(hour):
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


# Record 1 is updated, deleted and reinserted. Record 3 is new, with two updates at one timestamp.
CHANGE_BATCHES = [
    [
        (1, 12, timestamp_at_hour(50), False, "b", 30),
        (3, 14, timestamp_at_hour(1), False, "a", 2),
    ],
    [
        (1, 11, timestamp_at_hour(25), True, None, None),
        (3, 13, timestamp_at_hour(1), False, "a", 1),
    ],
    [(1, 10, timestamp_at_hour(-1), False, "a", 20), (2, 15, None, False, "b", None)]
    * 2,
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::3])
def test_late_arriving_changes_correct_stored_validity_periods(
    spark, table, output, order
):
    history = HistoryTable(spark, output)
    for batch_index in order:
        history.begin(table(RECORD_SCHEMA, [(1, "a", 10), (2, "a", 5)]))
        history.merge(table(CHANGE_FEED_SCHEMA, CHANGE_BATCHES[batch_index]))
    hours = [unix_seconds(column) / 3600 for column in ("valid_from", "valid_to")]
    assert rows(
        open_table(spark, output).select("row_id", "update_id", *hours, "v")
    ) == [
        (1, None, None, -1, 10),
        (1, 10, -1, 25, 20),
        (1, 12, 50, None, 30),
        (2, 15, None, None, None),
        (3, 14, 1, None, 2),
    ]


def test_as_of_returns_versions_valid_at_timestamp(spark, table, output):
    history = HistoryTable(spark, output)
    history.begin(table(RECORD_SCHEMA, [(1, "a", 10), (2, "a", 5)]))
    history.merge(table(CHANGE_FEED_SCHEMA, sum(CHANGE_BATCHES, [])))
    expected_update_ids = {
        timestamp_at_hour(-2): {1: None, 2: 15},
        timestamp_at_hour(-1): {1: 10, 2: 15},
        timestamp_at_hour(25) - timedelta(microseconds=1): {1: 10, 2: 15, 3: 14},
        timestamp_at_hour(25).replace(tzinfo=None): {2: 15, 3: 14},
        timestamp_at_hour(50).astimezone(timezone(timedelta(hours=-5))): {
            1: 12,
            2: 15,
            3: 14,
        },
    }
    for timestamp, expected in expected_update_ids.items():
        assert rows(history.as_of(timestamp).select("row_id", "update_id")) == list(
            expected.items()
        )
    assert "Exchange" not in get_physical_plan(history.as_of(timestamp_at_hour(0)))


def test_merge_reads_and_writes_only_affected_partitions(
    spark, table, tmp_path, output
):
    records = table(RECORD_SCHEMA, [(row_id, "a", 1) for row_id in range(-100, 300)])
    inserts = [
        (row_id, row_id, timestamp_at_hour(2), False, "c", 3)
        for row_id in range(1000, 1100)
    ]
    partitioned = HistoryTable(spark, output, range_records=20)
    partitioned.begin(records)
    partitioned.merge(table(CHANGE_FEED_SCHEMA, CHANGE_BATCHES[1] + inserts))

    mtimes = get_file_mtimes(output, "id_range=*/*.parquet")
    starts = {name: int(name.split("=")[1].split("/")[0]) for name in mtimes}
    affected = {
        max(start for start in starts.values() if start <= row_id)
        for row_id in (1, 2, 3)
    }
    unaffected = {
        name: Path(output, name).read_bytes()
        for name in mtimes
        if starts[name] not in affected
    }
    assert len(unaffected) > 10 and max(starts.values()) >= 1000
    for name in unaffected:
        # Corrupt the file so that any attempt to read it fails.
        Path(output, name).write_text("no Parquet")
    partitioned.merge(table(CHANGE_FEED_SCHEMA, CHANGE_BATCHES[0] + CHANGE_BATCHES[2]))
    for name, content in unaffected.items():
        assert Path(output, name).read_text() == "no Parquet"
        Path(output, name).write_bytes(content)

    single_partition = HistoryTable(spark, str(tmp_path / "in one range"))
    single_partition.begin(records)
    single_partition.merge(table(CHANGE_FEED_SCHEMA, sum(CHANGE_BATCHES, inserts)))
    assert rows(partitioned.read()) == rows(single_partition.read())


def test_feed_over_broadcast_limit_shuffles_only_changed_records(
    spark, table, output, configure
):
    configure({BROADCAST_LIMIT_CONFIG_KEY: 5000})
    history = HistoryTable(spark, output, range_records=10_000)
    history.begin(spark.range(50_000).selectExpr("id AS row_id", "'a' AS g", "id AS v"))
    updated_ids = range(0, 50_000, 250)
    with counted_shuffles(spark) as shuffle_metrics:
        history.merge(
            table(
                CHANGE_FEED_SCHEMA,
                [(i, i, timestamp_at_hour(1), False, "b", 0) for i in updated_ids],
            )
        )
    assert 0 < shuffle_metrics["rows"] < 25 * len(updated_ids)
    assert history.read().count() == 50_000 + len(updated_ids)
    assert rows(history.read().filter("valid_to IS NOT NULL").select("v")) == list(
        zip(updated_ids)
    )


def test_id_range_spread_over_many_tasks_is_written_as_one_file(spark, output):
    HistoryTable(spark, output).begin(spark.range(0, 400, 1, 40).toDF("row_id"))
    assert len(get_file_mtimes(output, "id_range=*/*.parquet")) == 1


def test_history_scans_each_source_at_most_twice_per_step(
    spark, table, tmp_path, output, configure
):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    records_path = str(tmp_path / "first-records")
    feed_path = str(tmp_path / "sent-messages")
    table(RECORD_SCHEMA, [(1, "a", 10), (2, "a", 5), (4, "a", 1)]).write.parquet(
        records_path
    )
    table(CHANGE_FEED_SCHEMA, sum(CHANGE_BATCHES, [])).write.parquet(feed_path)
    history = HistoryTable(spark, output)
    with recorded_plans() as plans:
        history.begin(open_table(spark, records_path))
        history.merge(open_table(spark, feed_path))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    for source in (records_path, feed_path, "/id_range="):
        assert sum(source in scan for scan in scans) == 2


def test_merge_compacts_partition_with_many_files(spark, table, output, configure):
    configure(
        {"spark.sql.files.maxRecordsPerFile": 10, "spark.sql.files.minPartitionNum": 40}
    )
    history = HistoryTable(spark, output)
    history.begin(
        spark.range(0, 400, 1, 1).selectExpr("id AS row_id", "'a' AS g", "id AS v")
    )
    assert len(get_file_mtimes(output, "id_range=*/*.parquet")) == 40
    configure({"spark.sql.files.maxRecordsPerFile": 0})
    history.merge(table(CHANGE_FEED_SCHEMA, CHANGE_BATCHES[0]))
    assert 0 < len(list(Path(output).glob("id_range=*/*.parquet"))) <= 2


def test_history_handles_null_ids_duplicate_ids_and_empty_feeds(spark, table, output):
    history = HistoryTable(spark, output, range_records=2)
    history.begin(table(RECORD_SCHEMA, [(None, "a", 1), (1, None, 2), (8, "a", 3)] * 2))
    history.merge(table(CHANGE_FEED_SCHEMA, []))
    history.merge(
        table(
            CHANGE_FEED_SCHEMA,
            [(i, 9, timestamp_at_hour(1), False, None, 4) for i in (None, 1, 1)],
        )
    )
    is_closed = col("valid_to").isNotNull()
    assert rows(history.read().select("row_id", "update_id", is_closed, "v")) == [
        (None, None, True, 1),
        (None, 9, False, 4),
        (1, None, True, 2),
        (1, 9, False, 4),
        *[(8, None, False, 3)] * 2,
    ]


def test_daily_totals_forward_fill_days_without_changes(table):
    records = table(RECORD_SCHEMA, [(1, "a", 10), (2, "c", 5)])
    feed = table(CHANGE_FEED_SCHEMA, sum(CHANGE_BATCHES, []))
    assert rows(daily_totals(records, feed, ["g"], "v")) == [
        (date(1969, 12, 31), "a", 1, 1, 20),
        (date(1969, 12, 31), "b", 1, 0, 0),
        (date(1970, 1, 1), "a", 2, 2, 22),
        (date(1970, 1, 1), "b", 1, 0, 0),
        (date(1970, 1, 2), "a", 1, 1, 2),
        (date(1970, 1, 2), "b", 1, 0, 0),
        (date(1970, 1, 3), "a", 1, 1, 2),
        (date(1970, 1, 3), "b", 2, 1, 30),
    ]


def test_linking_prefers_fewer_edits_to_proximity_and_writes_unmatched(
    spark, table, tmp_path, output
):
    known_places = [
        ("beta", None),
        ("BÉTA ", 9.0),
        ("beta", 4.0),
        ("betas", 1.0),
        ("", 1.0),
    ]
    cities = [
        (i, "aa", name, None, "01", 1, x, 1.0)
        for i, (name, x) in enumerate(known_places)
    ]
    incoming = ["béta,,01,,1", "beta,,01,,?", "betaz,,01,,2"]
    incoming += ["ebta,,01,,1", "beta,,02,,1", ",,01,,1"]
    lines = [f"AA,{fields},1" for fields in incoming]
    input_path = write_text(tmp_path / "delivery", "\n".join([*lines, "a note"]))
    links = link_records(spark, input_path, table(SCHEMAS["cities"], cities), output)
    unmatched = [(line_id, None, None, None) for line_id in (4, 5, 6)]
    assert rows(links) == [(1, 2, 0, 3.0), (2, 0, 0, None), (3, 3, 1, 1.0), *unmatched]
    assert rows(scan_lines(spark, f"{output}/unmatched").select("line")) == sorted(
        zip(lines[3:])
    )


def test_tiled_search_finds_nearest_of_many_same_name_places(table):
    rng = random.Random(1)
    fields = "g string, city string, latitude int, longitude int"
    queries, candidates = (
        [(rng.randrange(80), rng.randrange(80)) for _ in range(200)] for _ in "12"
    )
    records = table(
        f"id long, {fields}", [(i, "", "x", *p) for i, p in enumerate(queries)]
    )
    places = table(
        f"row_id long, {fields}", [(i, "", "x", *p) for i, p in enumerate(candidates)]
    )
    links = link_places(records, places, "id", ["g"], tile_places=40)
    assert [row[1] for row in rows(links)] == [
        min(range(200), key=lambda i: brute_force.squared(point, candidates[i]))
        for point in queries
    ]
