"""Queries that sort and repartition the city table."""

from pyspark.sql import DataFrame, SparkSession

from placemill.jobs import tables as jobs
from placemill.operators import ordering
from placemill.operators.cleaning import tagged_union
from placemill.operators.joins import REGION_KEY
from placemill.operators.numbering import with_positions
from placemill.sources.tables import read_table
from placemill.storage.workspace import scratch_path


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the cities by name, then population, in ascending order."""
    cities = read_table(spark, folder, "cities").select("city", "population", "row_id")
    return ordering.sort_rows(cities, cities.columns)


def sort_within_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the city updates clustered by ``row_id`` and sorted by send time within each group."""
    updates = read_table(spark, folder, "city_updates").select(
        "row_id", "sent_at", "update_id"
    )
    return ordering.sort_within_groups(updates, ["row_id"], ["sent_at", "update_id"])


def publish_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cities sorted by name and location, and return each row's output position.

    Sorted files enable data skipping on name. Nulls sort first and ``row_id`` breaks ties, so the
    order is deterministic regardless of the number of files.
    """
    cities = read_table(spark, folder, "cities")
    output_path = scratch_path(spark, "sorted-cities")
    published = jobs.publish_cities(cities, output_path)
    return with_positions(published).select("position", "row_id", "city")


def sort_within_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cities clustered by region, and return each row's position within its region.

    Clustering lets a single-region query scan one contiguous range. Each region is sorted by
    population descending, nulls last. The country is upper-cased; the region code is unchanged.
    """
    cities = read_table(spark, folder, "cities")
    output_path = scratch_path(spark, "by-region")
    numbered = with_positions(
        jobs.write_clustered_by_region(cities, output_path), by=REGION_KEY
    )
    return numbered.select("row_id", *REGION_KEY, "population", "position")


def rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Count cities per partition before and after repartitioning to the default parallelism."""
    cities = read_table(spark, folder, "cities")
    rebalanced = ordering.rebalance(cities, spark.sparkContext.defaultParallelism)
    stages = {
        "before": ordering.partition_sizes(cities),
        "after": ordering.partition_sizes(rebalanced),
    }
    return tagged_union(stages, tag="stage")


def rebalance_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cities as four evenly sized shards, and return each row's shard.

    Partitioning by country would skew the load across consumers. Rows are assigned to shards
    arbitrarily.
    """
    cities = read_table(spark, folder, "cities")
    output_path = scratch_path(spark, "shards")
    return jobs.write_shards(cities, output_path, shards=4).rows.select(
        "row_id", "shard"
    )
