"""Queries that build log-scale histograms of city populations."""

from pyspark.sql import DataFrame, SparkSession

from placemill.jobs import histograms as jobs
from placemill.operators import histograms
from placemill.operators.joins import normalize_keys
from placemill.operators.records import parse_records
from placemill.sources.tables import read_table, table_path
from placemill.storage.workspace import scratch_path


def log_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the number of raw records per power-of-ten population bucket.

    Populations span many orders of magnitude, so equal-width buckets would be uninformative. Each
    ``bucket`` is labeled by its upper bound, and only populations of at least 1 are counted.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "histogram")
    return jobs.write_log_histogram(spark, input_path, output_path, mode="count")


def log_histogram_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the count, average, min and max of raw populations per power of ten.

    Uses the same buckets as :func:`log_histogram_job`. The average is rounded down.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "histogram")
    return jobs.write_log_histogram(spark, input_path, output_path, mode="all")


def subdecade_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return summary statistics of the raw records in ten bins per power of ten.

    The finer bins show the distribution within a power of ten, such as spikes at rounded values.
    Zeros get a separate bin.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "histogram")
    return jobs.write_subdecade_histogram(spark, input_path, output_path, steps=10)


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cities in the typed table per power-of-two population bucket."""
    return histograms.log_histogram(
        read_table(spark, folder, "cities"), "population", base=2
    )


def log_histogram_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, average, min and max of the typed table's populations per power of ten."""
    return histograms.log_histogram_stats(
        read_table(spark, folder, "cities"), "population"
    )


def subdecade_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the typed table's populations in ten bins per power of ten."""
    return histograms.subdecade_histogram(
        read_table(spark, folder, "cities"), "population"
    )


def histogram_base_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population histogram for log bases 1.2, 2 and 10.

    All three come from a single scan and can be compared to choose a granularity.
    """
    cities = read_table(spark, folder, "cities")
    return histograms.histogram_base_sweep(cities, "population", [1.2, 2, 10])


def size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's bucket under each of the three bucketing formulas.

    The three histogram types use different bucket boundaries. This maps a city to its row in each
    histogram.
    """
    cities = read_table(spark, folder, "cities").select("row_id", "population")
    return histograms.with_log_bucket(cities, "population").drop("population")


def with_log_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each city update by population, in base 2 and with three bins per power of ten."""
    updates = read_table(spark, folder, "city_updates").select(
        "update_id", "population"
    )
    return histograms.with_log_bucket(updates, "population", base=2, steps=3)


def country_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's distribution of cities and population by order of magnitude.

    This distinguishes countries with many villages from those with a few large cities.
    ``pop_share_at_least`` is the share of the population living in cities of that size or larger.
    """
    cities = normalize_keys(read_table(spark, folder, "cities"), ["country"])
    return histograms.size_distribution(cities, "population", ["country"])


def delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-country population distribution drift between the raw input and the city table.

    Use this as a data quality check before loading. A high ``drift`` on many rows suggests that
    populations use different units or that the input is missing its small cities.
    """
    existing_cities = read_table(spark, folder, "cities")
    incoming_cities = parse_records(read_table(spark, folder, "city_lines"))
    old, new = (
        normalize_keys(cities, ["country"])
        for cities in (existing_cities, incoming_cities)
    )
    return histograms.histogram_drift(old, new, "population", ["country"])
