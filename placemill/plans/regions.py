"""Queries that join cities to regions, audit the join keys and aggregate by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placemill.jobs import regions as jobs
from placemill.operators import cleaning, joins, regions
from placemill.operators.joins import REGION_KEY
from placemill.sources.tables import read_table, table_path
from placemill.storage.workspace import scratch_path


def region_lookup_left_job(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the raw cities to their region names, then write and return the result.

    Unmatched cities get an empty region name. The country is upper-cased on the city side only, so
    a region with a lower-case country never matches. A duplicate region key produces one output
    line per match.
    """
    return jobs.write_region_lookup(spark, "left", *_job_paths(spark, folder))


def region_lookup_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the raw cities to their region names, then write and return the result.

    The join is case-insensitive on country and case-sensitive on region code. The output is
    clustered by region.
    """
    return jobs.write_region_lookup(spark, "inner", *_job_paths(spark, folder))


def enrich_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join the raw cities to regions case-insensitively, then write and return the result.

    This is the most lenient of the three joins, and keeps all city fields as strings. Records
    missing both country and region code are dropped.
    """
    return jobs.enrich_cities(spark, *_job_paths(spark, folder)).rows


def city_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the joined raw records, and return the population report.

    Profiles an input batch in a single run. The ``section`` column identifies each part: the
    ``summary`` of the named cities, one row per ``decade``, and the count of ``joined`` records.
    """
    return jobs.build_city_report(spark, *_job_paths(spark, folder))


def lookup_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the typed cities to their region names, using an empty name if unmatched."""
    joined = joins.lookup_left(
        *_read_cities_and_regions(spark, folder), REGION_KEY, "region_name"
    )
    return joined.select("region_name", "city")


def lookup_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the typed cities to their region names."""
    joined = joins.lookup_inner(
        *_read_cities_and_regions(spark, folder), REGION_KEY, "region_name"
    )
    return joined.select("region_name", "city")


def enrich_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the typed cities to their regions on a case-insensitive key."""
    return joins.enrich_join(*_read_cities_and_regions(spark, folder), REGION_KEY).drop(
        "row_id"
    )


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's normalized region key."""
    keys = read_table(spark, folder, "cities").select("row_id", *REGION_KEY)
    return joins.normalize_keys(keys, REGION_KEY)


def normalize_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw variants of each normalized region key in the city table.

    A case-sensitive join would treat these variants as different keys.
    """
    return joins.count_key_variants(read_table(spark, folder, "cities"), REGION_KEY)


def tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the keys and names of cities and regions, tagging each row with its source.

    This allows all records for a key to be processed in one pass. Duplicates are kept.
    """
    cities, region_lookup = _read_cities_and_regions(spark, folder)
    sources = {
        "city": cities.select(*REGION_KEY, col("city").alias("payload")),
        "region": region_lookup.select(
            *REGION_KEY, col("region_name").alias("payload")
        ),
    }
    return joins.normalize_keys(
        cleaning.tagged_union(sources), REGION_KEY, fold=["country"]
    )


def join_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each case normalization rule affects the join of cities to regions.

    Use this to choose a rule: it shows how many cities each one would drop or duplicate, without
    running the joins themselves.
    """
    return joins.audit_join_rules(*_read_cities_and_regions(spark, folder), REGION_KEY)


def region_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag region keys that are unlisted, unused, duplicated or mapped to conflicting names.

    The result shows what needs fixing in the region lookup table.
    """
    return regions.region_key_audit(*_read_cities_and_regions(spark, folder))


def repair_region_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the correct region key for cities unmatched only due to padding or leading zeros.

    Spreadsheets turn ``04`` into ``4``, so the affected cities fail to match in every join. Unlike
    codes predicted from coordinates, these repairs are safe to apply without manual review.
    """
    cities, region_lookup = _read_cities_and_regions(spark, folder)
    return regions.find_key_repairs(cities.select("row_id", *REGION_KEY), region_lookup)


def country_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of names, populations, coordinates and region codes per country.

    Compare each counter with ``n_rows`` to see which countries have reliable data.
    """
    return regions.summarize_country_quality(*_read_cities_and_regions(spark, folder))


def region_population_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute population statistics for every region in the lookup, even those without cities.

    Unnamed cities and unknown populations are excluded. Regions are deduplicated by key, keeping
    the name that sorts first.
    """
    return regions.region_population_stats(*_read_cities_and_regions(spark, folder))


def largest_city_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's largest city and its share of the region's population.

    A ``share`` near 1 means one city dominates the region. Ties are broken by name, descending.
    """
    return regions.largest_city_per_region(*_read_cities_and_regions(spark, folder))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most populous regions.

    Duplicate keys in the region table do not cause cities to be double-counted.
    """
    return regions.top_regions(*_read_cities_and_regions(spark, folder), k=100)


def _read_cities_and_regions(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "cities"), read_table(spark, folder, "regions")


def _job_paths(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    output_path = scratch_path(spark, "joined")
    return (
        table_path(folder, "city_lines"),
        table_path(folder, "region_lines"),
        output_path,
    )
