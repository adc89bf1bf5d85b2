"""Replacing regions and comparing editions. The places are made up for the tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placemill.jobs.countries import CountryTable
from placemill.operators.revisions import diff_tables
from placemill.sources.tables import SCHEMAS
from placemill.storage.publishing import PublishedFolder
from tests.gazetteers import HEADER
from tests.helpers import another_run, get_file_mtimes, rows, write_text

STORED_KEYS = [
    ("aa", "01"),
    ("AA", "02"),
    ("bb", "01"),
    (None, None),
    ("../é " * 99, "01"),
]
INCOMING_LINES = [
    HEADER,
    "AA,new,,01,5,1,2",
    "a note",
    ",,,,n/a,x,3",
    "cc,other,,01,1,1,1",
]
EXPECTED_SOURCE_KEYS = [
    ("cities", 1),
    ("cities", 2),
    ("cities", 4),
    *(("delivery", n) for n in (2, 4, 5)),
]


@pytest.fixture
def cities(table):
    records = [
        (n, country, "old", None, code, 1, 0.0, 0.0)
        for n, (country, code) in enumerate(STORED_KEYS)
    ]
    return table(SCHEMAS["cities"], records)


@pytest.fixture
def delivery(tmp_path):
    return write_text(tmp_path / "delivery", "\n".join(INCOMING_LINES))


def read_source_keys(*paths) -> list[tuple]:
    records = [row for path in paths for row in pq.read_table(path).to_pylist()]
    return sorted((row["source"], row["source_id"]) for row in records)


def test_deliver_replaces_matching_regions_without_stale_files(
    spark, cities, delivery, output
):
    country_table = CountryTable(spark, output)
    country_table.load(cities)
    original_mtimes = get_file_mtimes(Path(output, "country_key=BB"))
    user_file = write_text(Path(output, "country_key=AA", "_notes"), "mine")
    for _ in range(2):
        country_table.deliver(delivery)
        assert read_source_keys(output) == EXPECTED_SOURCE_KEYS
    assert read_source_keys(*Path(output).rglob("*.parquet")) == EXPECTED_SOURCE_KEYS
    assert (
        get_file_mtimes(Path(output, "country_key=BB")) == original_mtimes
        and Path(user_file).exists()
    )
    assert ("delivery", 4, *[None] * 6, 3.0) in rows(country_table.read())


def test_rerun_after_interruption_loses_no_rows(
    spark, cities, delivery, output, monkeypatch, caplog
):
    def interrupt(*args):
        raise InterruptedError

    country_table = CountryTable(spark, output)
    with another_run(), monkeypatch.context() as patch, pytest.raises(InterruptedError):
        country_table.load(cities)
        patch.setattr(PublishedFolder, "_bring_up", interrupt)
        country_table.deliver(delivery)
    country_table.deliver(delivery)
    assert read_source_keys(output) == EXPECTED_SOURCE_KEYS
    assert all(folder in caplog.text for folder in country_table.store.superseded())


def test_diff_tables_uses_exact_null_safe_comparison(table):
    schema = "row_id bigint, name string, x double"
    nan = float("nan")
    old_rows = [
        (1, "a", nan),
        (2, None, -0.0),
        (3, "é", 1.0),
        (4, "", None),
        (5, None, None),
    ]
    new_rows = [
        (1, "a", nan),
        (2, None, 0.0),
        (3, "e\u0301", 1.0),
        (4, None, 2.0),
        (6, None, None),
    ]
    assert rows(diff_tables(table(schema, old_rows), table(schema, new_rows))) == [
        (3, "revised", ["name"], "e\u0301", 1.0),
        (4, "revised", ["name", "x"], None, 2.0),
        (5, "deleted", [], None, None),
        (6, "added", [], None, None),
    ]
