"""Data cleaning and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from placemill.jobs import cleaning as jobs
from placemill.jobs.tables import upsert_cities
from placemill.operators import cleaning, quality, records
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.regions import find_duplicate_names
from placemill.operators.revisions import decade_transitions
from placemill.sources.tables import read_table, table_path
from placemill.storage.workspace import scratch_path


def clean_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the populated places from the raw lines, write them in sorted order and return them.

    This is the first step for a new delivery. A place is populated if its population is an integer
    of at least 1. Names and coordinates remain strings, and duplicates are kept. The job also logs
    the :func:`quality_counters`.
    """
    output_path = scratch_path(spark, "clean-cities")
    return jobs.clean_cities(spark, table_path(folder, "city_lines"), output_path).rows


def load_city_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into a typed table, quarantine malformed lines, and return the table.

    Downstream jobs can then skip parsing. Empty or unparseable fields become null, but value ranges
    are not validated. Every line is written to either the table or the quarantine.
    """
    output_path = scratch_path(spark, "city-table")
    return jobs.load_city_table(
        spark, table_path(folder, "city_lines"), output_path
    ).table


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw lines that are well-formed city records."""
    return records.drop_malformed(read_table(spark, folder, "city_lines"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the numeric fields of every raw record, returning null for unparseable values."""
    column_types = {"population": "bigint", "latitude": "double", "longitude": "double"}
    fields_df = records.split_records(read_table(spark, folder, "city_lines"))
    return records.coerce_numeric(fields_df, column_types).select(
        "line_id", *column_types
    )


def validate_city_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report every raw line that is malformed or contains an unparseable number, with the reason.

    This is the error report to send to a supplier. Each line's ``reason`` is the first match among
    ``empty``, ``header``, ``short``, ``long``, ``bad_population`` and ``bad_coordinate``.
    """
    return quality.find_invalid_city_lines(
        read_table(spark, folder, "city_lines")
    ).drop("line")


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records with a name and those with a population, and sum the population.

    Returns a single-row quality summary of a delivery. The counts are independent: ``nb_pop``
    doesn't require a name, and ``nb_cities`` doesn't require a population.
    """
    parsed_df = records.parse_records(read_table(spark, folder, "city_lines"))
    return quality.quality_counters(parsed_df, "city", "population").drop("n_rows")


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return line counts and quality counters for each input file.

    A high ``n_short`` indicates a truncated file or one in the wrong format.
    """
    return quality.summarize_file_quality(read_table(spark, folder, "city_lines"))


def validity_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and total population of the cities that pass each validity rule.

    Jobs differ in whether they include zeros, negative values and unnamed places. Use this to
    reconcile their totals.
    """
    return quality.validity_rule_counts(
        read_table(spark, folder, "cities"), "city", "population"
    )


def filter_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the named cities whose population is neither null nor the sentinel for unknown."""
    cities = read_table(spark, folder, "cities").select("row_id", "city", "population")
    return cleaning.filter_valid(cities, "population", "not_sentinel", name="city")


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, location and population of the populated places in the city table."""
    cities = read_table(spark, folder, "cities")
    return cleaning.clean_records(
        cities, ["city", "latitude", "longitude"], "population"
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (country, city) pairs, without normalizing them."""
    return cleaning.distinct_rows(
        read_table(spark, folder, "cities"), ["country", "city"]
    )


def distinct_name_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (name, population) pairs with their row counts.

    Rankings count each pair once, so ``n_rows`` shows how many rows they deduplicate into one. No
    rows are filtered out, and a null name is distinct from an empty string.
    """
    cities = read_table(spark, folder, "cities")
    return cleaning.distinct_rows(cities, ["city", "population"], count="n_rows")


def dedupe_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cities by location, name and region key, keeping the most populous row.

    Redelivered places would otherwise be double-counted in every total. Ties are broken by the
    lowest ``row_id``, and ``n_copies`` is the number of input rows with the same key.
    """
    cities = normalize_keys(read_table(spark, folder, "cities"), REGION_KEY)
    dedup_key = ["longitude", "latitude", "city", *REGION_KEY]
    return cleaning.deduplicate_by_max(cities, dedup_key, "population", "row_id")


def repeated_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names shared by multiple records, and the geographic spread of each.

    These names are ambiguous without a region or country.
    """
    return find_duplicate_names(read_table(spark, folder, "cities"))


def upsert_city_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all updates, inserts and deletes to the city table, then publish and return it.

    The latest change to each record wins, regardless of arrival order. ``update_id`` identifies the
    message that set each row, and is null for unchanged rows.
    """
    cities = read_table(spark, folder, "cities")
    updates = read_table(spark, folder, "city_updates")
    return upsert_cities(cities, updates, scratch_path(spark, "revised-cities"))


def size_class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the update feed would move cities between power-of-ten population classes.

    This is a preview of :func:`upsert_city_updates`. Most updates should leave the class unchanged;
    many shifts of the same magnitude indicate a faulty feed.
    """
    cities = read_table(spark, folder, "cities")
    updates = read_table(spark, folder, "city_updates")
    return decade_transitions(cities, updates, "population")
