"""Job that builds a city hierarchy in which each city's parent is the nearest larger city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, when

from placemill.functions.validity import has_known_location, is_valid
from placemill.operators.forests import subtree_totals
from placemill.operators.spatial.precedence import (
    LOCATIONS_PER_TILE,
    find_nearest_preceding,
)
from placemill.storage.files import read_parquet, require_absent
from placemill.storage.workspace import materialize, scratch_scope

# Distances within this tolerance are treated as equal.
TIE_TOLERANCE_KM = 1e-6

# Latitude band height in degrees. Sorting by band keeps most cities close to their parents.
_STRIP_DEGREES = 4


def write_city_hierarchy(
    cities_df: DataFrame, output: str, locations_per_tile: int = LOCATIONS_PER_TILE
) -> DataFrame:
    """Write each city's parent, distance to it, depth, and subtree place count and population.

    Only cities with a population of at least 1 and coordinates other than the (0, 0) placeholder
    are included. They are ranked by population descending, then by ``row_id``. A city's parent is
    the nearest higher-ranked city by great-circle distance, regardless of country, so the largest
    city is the root.
    """
    spark = cities_df.sparkSession
    require_absent(spark, output)
    places_df = cities_df.filter(
        has_known_location() & is_valid("population", "positive")
    ).select(
        col("row_id").alias("id"),
        (-col("population")).alias("order"),
        "latitude",
        "longitude",
    )
    node_metrics = {"n_places": lit(1).cast("bigint"), "total_pop": -col("order")}
    locality_keys = [floor(col("latitude") / _STRIP_DEGREES), "longitude", "latitude"]
    distance = col("distance_km")
    with scratch_scope(spark):
        edges_df = find_nearest_preceding(
            places_df,
            TIE_TOLERANCE_KM,
            locations_per_tile,
            keep=places_df.drop("id").columns,
        )
        nodes_df = edges_df.unionByName(
            places_df.orderBy("order", "id").limit(1), allowMissingColumns=True
        )
        nodes_df = materialize(nodes_df, "nodes").withColumns(node_metrics)
        hierarchy_df = subtree_totals(
            nodes_df, list(node_metrics), locality_keys, keep=["parent", "distance_km"]
        ).select(
            col("id").alias("row_id"),
            col("parent").alias("parent_row_id"),
            when(distance < TIE_TOLERANCE_KM, 0.0)
            .otherwise(distance)
            .alias("distance_km"),
            col("depth").cast("int"),
            *node_metrics,
        )
        hierarchy_df.write.parquet(output)
    return read_parquet(spark, hierarchy_df.schema, output)
