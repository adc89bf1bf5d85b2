"""Queries that reconcile updates and new input batches with the city table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from placemill.jobs.countries import CountryTable
from placemill.jobs.history import HistoryTable
from placemill.jobs.matching import link_records
from placemill.jobs.tables import refresh_and_report
from placemill.operators.history import daily_totals
from placemill.operators.joins import normalize_keys
from placemill.sources.tables import read_table, table_path
from placemill.storage.workspace import scratch_path


def refresh_and_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, update and export the city table, and return export counts before and after.

    This runs the nightly refresh end to end and reports what a consumer of the text export sees. A
    city without a longitude is exported with too few fields, so it is not counted.
    """
    output_paths = scratch_path(spark, "table"), scratch_path(spark, "export")
    return refresh_and_report(*_read_cities_and_updates(spark, folder), *output_paths)


def population_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return end-of-day city counts and population per country for every day with a change.

    Days are in UTC and based on event time, regardless of how late an update was sent. An update
    without a timestamp is treated as effective from the start.
    """
    tables = (
        normalize_keys(df, ["country"])
        for df in _read_cities_and_updates(spark, folder)
    )
    return daily_totals(*tables, ["country"], "population")


def city_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the city table as of 2025-03-01 00:00 UTC from its history table.

    This restates a monthly snapshot: a February change is included even if it arrived weeks late.
    """
    cities, updates = _read_cities_and_updates(spark, folder)
    history = HistoryTable(spark, scratch_path(spark, "history"))
    history.begin(cities)
    history.merge(updates)
    return history.as_of(datetime(2025, 3, 1))


def link_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link each raw record to its best fuzzy match in the city table.

    A match must be in the same region and have a name within edit distance 1, ignoring case and
    accents. Unmatched records are treated as new cities and get a null ``row_id``.
    """
    input_path = table_path(folder, "city_lines")
    cities = read_table(spark, folder, "cities")
    return link_records(spark, input_path, cities, scratch_path(spark, "links"))


def replace_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cities partitioned by country, and overwrite the regions present in the raw batch.

    The batch is applied twice to simulate a retry; the overwrite is idempotent. Only one copy of
    the table remains, and any tool can read it directly from its path.
    """
    table = CountryTable(spark, scratch_path(spark, "countries"))
    table.load(read_table(spark, folder, "cities"))
    for _ in range(2):
        table.deliver(table_path(folder, "city_lines"))
    return table.read()


def _read_cities_and_updates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "cities"), read_table(
        spark, folder, "city_updates"
    )
