"""Shared fixtures: a single Spark session and the gazetteer datasets used by the tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings as hypothesis_settings

from placemill.operators.small_tables import create_local_table
from placemill.session import build_session
from tests import gazetteers
from tests.helpers import write_text

hypothesis_settings.register_profile(
    "placemill", deadline=None, derandomize=True, database=None
)
hypothesis_settings.load_profile("placemill")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries failed tasks once. Results must not depend on its unusual time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(settings):
        for key, value in settings.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table query plans by disabling broadcasts and partition coalescing."""
    configure(gazetteers.LARGE_INPUT_SETTINGS)


@pytest.fixture(scope="session")
def table(spark):
    """A factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_table(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir():
    """The directory containing the sample gazetteers ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample(data_dir):
    """A sample gazetteer of 20,000 cities."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small gazetteer of edge-case rows and skewed keys, with several files per table."""
    return gazetteers.write(
        tmp_path_factory.mktemp("awkward"), gazetteers.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A gazetteer whose tables have no rows."""
    return gazetteers.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def city_file(tmp_path):
    return write_text(tmp_path / "cities.txt", "\n".join(gazetteers.CITY_LINES))


@pytest.fixture
def region_file(tmp_path):
    return write_text(tmp_path / "regions.txt", "\r\n".join(gazetteers.REGION_LINES))


@pytest.fixture
def output(tmp_path):
    """An output path that doesn't exist yet."""
    return str(tmp_path / "the output")
