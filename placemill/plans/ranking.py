"""Queries that rank cities by population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from placemill.jobs.ranking import write_top_cities
from placemill.operators import topk
from placemill.operators.cleaning import distinct_rows, filter_valid
from placemill.operators.joins import normalize_keys
from placemill.operators.numbering import running_totals
from placemill.sources.tables import read_table, table_path
from placemill.storage.workspace import scratch_path


def top_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 100 most populous cities of the raw lines, and return them.

    A pair of population and name counts once however often it was delivered. Equal populations are
    ordered by name descending.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "top-cities")
    return write_top_cities(spark, input_path, output_path, k=100)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most populous cities of the typed table."""
    return topk.top_k(read_table(spark, folder, "cities"), "population", "city", k=10)


def ranked_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The thousand most populous cities of the typed table, with their ranks."""
    return topk.ranked_top_k(
        read_table(spark, folder, "cities"), "population", "city", k=1000
    )


def top_cities_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most populous cities of every country.

    Repeats and ties are treated as in :func:`top_cities_job`.
    """
    cities = normalize_keys(read_table(spark, folder, "cities"), ["country"])
    return topk.ranked_top_k(cities, "population", "city", k=10, by=["country"])


def population_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the distinct named cities by population, with a running population total.

    Shows how many cities account for a given share of the total population. Duplicates and ties are
    handled as in :func:`top_cities_job`.
    """
    cities = filter_valid(
        read_table(spark, folder, "cities"), "population", name="city"
    )
    deduped = distinct_rows(cities, ["city", "population"])
    ranked = running_totals(
        deduped, [desc("population"), desc("city")], sums=["population"]
    )
    return ranked.select(
        col("position").alias("rank"),
        "city",
        "population",
        col("running_population").alias("running_pop"),
    )
