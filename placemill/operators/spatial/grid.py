"""Aggregate places and population on a latitude/longitude grid."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, sequence, when

from placemill.functions.aggregates import population_metrics
from placemill.functions.validity import has_valid_coordinates, is_valid
from placemill.operators.components import connected_components
from placemill.operators.small_tables import skew_safe_join
from placemill.operators.spatial.linking import label_grid_components
from placemill.storage.workspace import checkpoint

# Limits each tile that a find_settled_areas task processes to a million cells.
_MAX_TILE_SIDE = 1000


def population_grid(places_df: DataFrame) -> DataFrame:
    """Compute the row count, population metrics and maximum population per one-degree cell."""
    valid_population = when(is_valid("population", "positive"), col("population"))
    return (
        places_df.filter(has_valid_coordinates())
        .groupBy(
            floor("latitude").cast("int").alias("lat_cell"),
            floor("longitude").cast("int").alias("lon_cell"),
        )
        .agg(
            count("*").alias("n_rows"),
            *population_metrics("population"),
            F.max(valid_population).alias("max_value"),
        )
    )


def find_settled_areas(
    places_df: DataFrame, cells_per_degree: int = 4, min_population: int = 10_000
) -> DataFrame:
    """Group adjacent cells of at least ``min_population`` into areas of any shape and size.

    Returns ``first_row_id`` (the area's minimum ``row_id``), ``n_cells``, ``n_cities`` and
    ``total_pop``.
    """
    if cells_per_degree < 1:
        raise ValueError(f"cells_per_degree must be at least 1, not {cells_per_degree}")
    cells_df = (
        places_df.filter(has_valid_coordinates() & is_valid("population", "positive"))
        .groupBy(
            floor(col("latitude") * cells_per_degree).alias("x"),
            floor(col("longitude") * cells_per_degree).alias("y"),
        )
        .agg(
            F.min("row_id").cast("bigint").alias("cell"),
            count("*").alias("n_cities"),
            F.sum("population").alias("total_pop"),
        )
        .filter(col("total_pop") >= min_population)
    )
    # At this side length, a full tile is as large as all the tile boundaries of a full grid.
    tile_side = round((4 * 180 * 360 * cells_per_degree**2) ** (1 / 3))
    return (
        with_area_id(cells_df, min(tile_side, _MAX_TILE_SIDE))
        .groupBy(col("area").alias("first_row_id"))
        .agg(
            count("*").alias("n_cells"),
            F.sum("n_cities").alias("n_cities"),
            F.sum("total_pop").alias("total_pop"),
        )
    )


def with_area_id(cells_df: DataFrame, tile_side: int) -> DataFrame:
    """Add ``area``, the minimum ``cell`` id in each cell's connected component of the ``x, y`` grid.

    Tiles that overlap by one cell are labelled in parallel. The shared boundary cells are then used
    to merge labels across tiles.
    """

    def tile_index(axis: str, offset: int = 0) -> Column:
        return floor((col(axis) - offset) / tile_side)

    def label_tile(tile: pa.Table) -> pa.Table:
        labels = label_grid_components(
            *(tile[name].to_numpy() for name in ("cell", "x", "y"))
        )
        return tile.append_column("label", pa.array(labels))

    tiled_df = cells_df
    for axis in ("x", "y"):
        tiled_df = tiled_df.withColumn(
            f"tile_{axis}", explode(sequence(tile_index(axis, 1), tile_index(axis)))
        )
    schema = tiled_df.withColumn("label", col("cell")).schema
    labelled_df = checkpoint(
        tiled_df.groupBy("tile_x", "tile_y").applyInArrow(label_tile, schema)
    )
    boundary_df = labelled_df.filter(
        (col("x") % tile_side == 0) | (col("y") % tile_side == 0)
    )
    components_df = checkpoint(
        connected_components(boundary_df.select("cell", "label"))
    )
    area_ids_df = components_df.groupBy("component").agg(F.min("node").alias("area"))
    label_to_area_df = skew_safe_join(components_df, area_ids_df, ["component"]).select(
        col("node").alias("label"), "area"
    )
    deduplicated_df = labelled_df.filter(
        (col("tile_x") == tile_index("x")) & (col("tile_y") == tile_index("y"))
    )
    area = coalesce("area", "label").alias("area")
    return skew_safe_join(deduplicated_df, label_to_area_df, ["label"], "left").select(
        *cells_df.columns, area
    )
