"""Job that computes each region's convex hull from the coordinates of its places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from placemill.functions.validity import has_known_location, is_valid
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.spatial.outlines import area, compute_convex_hulls, perimeter
from placemill.storage.files import read_parquet, require_absent

# Areas below this many square degrees are treated as rounding error from collinear points.
MIN_AREA = 1e-6


def write_region_outlines(cities_df: DataFrame, output: str) -> DataFrame:
    """Write each region's place count ``n``, ``area``, ``perimeter``, center and ``corners``.

    The center is the population-weighted centroid, or null if no population is known. Only places
    with known coordinates are included, which excludes the (0, 0) placeholder.
    """
    require_absent(cities_df.sparkSession, output)
    axes = ["latitude", "longitude"]
    places_df = normalize_keys(cities_df.filter(has_known_location()), REGION_KEY)
    weight = when(is_valid("population", "positive"), col("population").cast("double"))
    region_stats_df = places_df.groupBy(*REGION_KEY).agg(
        count("*").alias("n"),
        *[
            (F.sum(weight * col(axis)) / F.sum(weight)).alias(f"center_{axis}")
            for axis in axes
        ],
    )
    corners = col("corners")
    outlines_df = region_stats_df.join(
        compute_convex_hulls(places_df, REGION_KEY, *axes), REGION_KEY
    ).select(
        *REGION_KEY,
        "n",
        when(area(corners) >= MIN_AREA, area(corners)).otherwise(0.0).alias("area"),
        perimeter(corners).alias("perimeter"),
        *[f"center_{axis}" for axis in axes],
        corners.cast("array<struct<latitude: double, longitude: double>>"),
    )
    outlines_df.write.parquet(output)
    return read_parquet(cities_df.sparkSession, outlines_df.schema, output)
