"""Spatial queries: radius filters, nearest-neighbour searches and grid aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from placemill.functions.validity import has_valid_coordinates
from placemill.jobs.hierarchy import write_city_hierarchy
from placemill.jobs.outlines import write_region_outlines
from placemill.operators.cleaning import filter_valid
from placemill.operators.spatial import grid, radius
from placemill.operators.spatial.nearest import find_nearest_site
from placemill.sources.tables import read_table
from placemill.storage.workspace import scratch_path

MAJOR_CITY_MIN_POPULATION = 1_000_000


def points_within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the points strictly inside the unit circle.

    Points on the boundary or with a NaN coordinate are excluded.
    """
    return radius.filter_within_radius(read_table(spark, folder, "points"), "x", "y")


def radius_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the points inside and outside the unit circle, excluding and including the boundary.

    For points uniformly distributed over the unit square, ``share`` approximates pi / 4, which
    serves as a sanity check on the data source.
    """
    return radius.radius_share(read_table(spark, folder, "points"), "x", "y")


def running_radius_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative share of points in the unit circle and the pi estimate per split.

    Shows how many splits the estimate takes to converge, and at which split a source started
    producing bad data.
    """
    shares = radius.running_radius_share(
        read_table(spark, folder, "points"), "x", "y", "split_id"
    )
    return shares.withColumn("pi_estimate", 4 * col("share"))


def within_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities at most 65 degrees from latitude 0, longitude 0."""
    cities = read_table(spark, folder, "cities").select(
        "row_id", "latitude", "longitude"
    )
    return radius.filter_within_radius(
        cities, "latitude", "longitude", radius=65, inclusive=True
    )


def radius_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of all cities that pass the :func:`within_radius` filter."""
    cities = read_table(spark, folder, "cities")
    return radius.radius_share(cities, "latitude", "longitude", 65, [True]).drop(
        "inclusive"
    )


def population_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city count and population per one-degree grid cell.

    The result can feed a density map. Cities with out-of-range coordinates are excluded.
    """
    return grid.population_grid(read_table(spark, folder, "cities"))


def settled_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of quarter-degree cells with a population of at least 10,000.

    These represent urban areas, which can cross region borders and have any shape. Diagonal
    neighbours count as adjacent. Each area is identified by its minimum ``row_id``.
    """
    return grid.find_settled_areas(read_table(spark, folder, "cities"))


def population_around_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city count and population under one degree from each of the 100 largest cities.

    This measures the catchment area rather than the city proper. Each total includes the central
    city itself, and a city can count towards several totals.
    """
    cities = filter_valid(read_table(spark, folder, "cities"), "population").filter(
        has_valid_coordinates()
    )
    return radius.totals_around_hubs(
        cities, "row_id", "population", "latitude", "longitude", 100
    )


def nearest_major_city(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest major city and its distance for each city with valid coordinates.

    A major city has a population of at least one million. The distance, in degrees, measures
    remoteness. The search is not limited by country or distance; ties go to the lower ``row_id``.
    """
    cities = read_table(spark, folder, "cities").filter(has_valid_coordinates())
    points, sites = (
        df.select("row_id", "latitude", "longitude").toDF("id", "x", "y")
        for df in (
            cities,
            cities.filter(col("population") >= MAJOR_CITY_MIN_POPULATION),
        )
    )
    return find_nearest_site(points, sites).toDF("row_id", "major_row_id", "distance")


def region_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the convex hull of each region's cities, and return its size and centroid.

    The gazetteer has no region boundaries, so the hull approximates them; an oversized hull
    indicates an outlier coordinate. The centroid is population-weighted. Coordinates of (0, 0) are
    treated as missing.
    """
    cities = read_table(spark, folder, "cities")
    output_path = scratch_path(spark, "outlines")
    return write_region_outlines(cities, output_path).drop("corners")


def city_hierarchy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link each city to the nearest larger one, and total the cities and population per subtree.

    This shows which centre serves each city and the size of each centre's catchment. Distances are
    great-circle kilometres, so they are valid across the antimeridian and the poles.
    """
    cities = read_table(spark, folder, "cities")
    return write_city_hierarchy(cities, scratch_path(spark, "hierarchy"))
