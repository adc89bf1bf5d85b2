"""Queries that compute exact statistics over the city table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from placemill.functions.validity import SENTINEL, has_name
from placemill.operators import statistics
from placemill.operators.cleaning import filter_valid
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.sources.tables import read_table


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the named cities with a known population."""
    cities = read_table(spark, folder, "cities")
    return statistics.count_rows(
        filter_valid(cities, "population", "not_sentinel", name="city")
    )


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, min, max, sum, mean and variance of the named cities' known populations."""
    return statistics.summary_stats(
        read_table(spark, folder, "cities"), "population", name="city"
    )


def decade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute population statistics per power-of-ten bucket, sorted ascending with zeros first."""
    cities = read_table(spark, folder, "cities")
    return statistics.decade_stats(cities, "population").orderBy("decade")


def column_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each numeric column over the named cities.

    Placeholders such as -999 show up in the min and max. Nulls, NaN, infinities and the population
    sentinel -1 are excluded. The variance uses ``n`` as its divisor.
    """
    numeric_columns = {
        "population": nullif(col("population"), lit(SENTINEL)),
        "latitude": col("latitude"),
        "longitude": col("longitude"),
    }
    named_cities = read_table(spark, folder, "cities").filter(has_name("city"))
    return statistics.column_summary(named_cities, numeric_columns)


def population_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up population totals to the region, country and world levels.

    Only populations of at least 1 are included. Totals at each ``level`` sum to those of the next.
    """
    levels = ["region", "country", "world"]
    return statistics.rollup_totals(
        _read_populated_cities(spark, folder), "population", REGION_KEY, levels
    )


def population_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find cities whose log population is over three standard deviations from the country mean.

    These may indicate a typo or a unit error. ``z`` is the signed z-score.
    """
    cities = _read_populated_cities(spark, folder).select(
        "row_id", "country", "population"
    )
    return statistics.find_log_outliers(cities, "population", ["country"], limit=3.0)


def population_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles and upper percentiles of population per country.

    These are more informative than the mean for a heavy-tailed distribution. Each percentile is an
    observed value; there is no interpolation.
    """
    cities = _read_populated_cities(spark, folder)
    return statistics.exact_percentiles(
        cities, "population", ["country"], [25, 50, 75, 90, 99]
    )


def rank_size_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law of population against rank for each country.

    A ``slope`` near -1 matches Zipf's law, and a low ``r2`` suggests incomplete data. Countries
    with fewer than three cities or only one distinct population are excluded.
    """
    return statistics.fit_rank_size(
        _read_populated_cities(spark, folder), "population", ["country"]
    )


def _read_populated_cities(spark: SparkSession, folder: str) -> DataFrame:
    cities = read_table(spark, folder, "cities")
    return normalize_keys(filter_valid(cities, "population"), REGION_KEY)
