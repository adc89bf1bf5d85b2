"""Applying a feed to a table. The records are made up for the tests."""

import pytest

from placemill.jobs.tables import upsert_cities
from placemill.operators.revisions import apply_revisions
from placemill.operators.small_tables import BROADCAST_LIMIT_CONFIG_KEY
from tests.helpers import recorded_plans, rows

CHANGE_FEED_SCHEMA = (
    "row_id long, update_id long, changed_at timestamp, is_deleted boolean, v long"
)
RECORD_SCHEMA = "row_id long, v long"


def test_upsert_scans_change_feed_once(spark, table, tmp_path, output):
    feed_path = str(tmp_path / "feed")
    table(
        CHANGE_FEED_SCHEMA, [(1, 7, None, False, 11), (2, 8, None, True, None)]
    ).write.parquet(feed_path)
    records = table(RECORD_SCHEMA, [(1, 10), (2, 20), (3, 30)])
    with recorded_plans() as plans:
        upserted_df = upsert_cities(records, spark.read.parquet(feed_path), output)
    assert sum(plan.count("FileScan") for plan in plans) == 1
    assert rows(upserted_df) == [(1, 11, 7), (3, 30, None)]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_apply_revisions_handles_null_ids_duplicate_ids_and_empty_feed(
    table, configure, limit
):
    configure({BROADCAST_LIMIT_CONFIG_KEY: limit})
    records = table(RECORD_SCHEMA, [(None, 1), *[(1, 10), (2, 20), (3, None)] * 2])
    updates = [
        (None, 5, None, False, 2),
        (1, 6, None, False, 11),
        (2, 7, None, None, 21),
    ] * 2
    assert rows(apply_revisions(records, table(CHANGE_FEED_SCHEMA, updates))) == [
        (None, 1, None),
        (None, 2, 5),
        (1, 11, 6),
        *[(3, None, None)] * 2,
    ]
    assert rows(
        apply_revisions(records, table(CHANGE_FEED_SCHEMA, [])).drop("update_id")
    ) == rows(records)
