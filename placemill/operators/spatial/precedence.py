"""Find each place's nearest higher-ranked neighbour by great-circle distance.

Places are first deduplicated by location, and the locations are partitioned into tiles of bounded
size. Searching a location's home tile gives an upper bound on the distance. The query is then sent
only to the other tiles that lie within that bound and contain a higher-ranked location. Most
queries need no other tile, while the few top-ranked ones search as far as necessary.
"""

import sys
from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from placemill.operators.ordering import sort_rows
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.operators.spatial.globe import (
    RankedKDTree,
    angular_distances,
    min_box_angular_distances,
    to_unit_vectors,
)
from placemill.storage.workspace import materialize

# Pickle by value: part of this module runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_RADIUS_KM = 6371.0
LOCATIONS_PER_TILE = 250_000
# The tile index is broadcast, at 72 bytes per tile. Beyond this count, the tile size grows instead.
MAX_TILES = 500_000

_LOCATION_COLUMNS = ["latitude", "longitude"]
_RANK_COLUMNS = ["order", "id"]
_BBOX_COLUMNS = ["south", "north", "west", "east"]
# Each location has one query for its top-ranked place, plus one shared by any other places there.
_QUERY_COLUMNS = [*_RANK_COLUMNS, *_LOCATION_COLUMNS, "for_others"]
# Each row pairs a query with either a candidate match or another tile to search (``visit``).
# ``is_final`` marks a candidate that is the only result row for its query.
_RESULT_SCHEMA = (
    "order long, id long, latitude double, longitude double, for_others boolean,"
    " parent_order long, parent long, arc double, visit long, is_final boolean"
)


def find_nearest_preceding(
    places: DataFrame,
    tolerance_km: float = 1e-6,
    tile_spots: int = LOCATIONS_PER_TILE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``id``, ``parent`` and great-circle ``distance_km`` for all but the top-ranked place.

    Places need a unique bigint ``id``, a bigint ``order``, and a valid ``latitude`` and
    ``longitude``. They are ranked by order and then by id, both ascending. Candidates within
    ``tolerance_km`` of the minimum distance are tied, and the highest-ranked one is selected.

    ``keep`` adds any of ``order``, ``latitude`` and ``longitude`` to the result. The longitude is
    normalized to 0 at the poles and 180 on the antimeridian.
    """
    at_pole = F.abs("latitude") == 90
    longitude = col("longitude")
    normalized_longitude = (
        when(at_pole, 0.0).when(longitude == -180, 180.0).otherwise(longitude)
    )
    places = places.select(
        *_RANK_COLUMNS, "latitude", normalized_longitude.alias("longitude")
    )
    locations, tile_spots = _assign_location_tiles(places, tile_spots)
    tile_index = places.sparkSession.sparkContext.broadcast(
        _collect_tile_index(locations)
    )
    tolerance = tolerance_km / EARTH_RADIUS_KM

    home_results = locations.groupBy("tile").applyInArrow(
        lambda table: _search_home_tile(table, tile_index.value, tolerance),
        _RESULT_SCHEMA,
    )
    home_results = materialize(home_results, "replies")
    query_groups, location_groups = _group_queries_and_locations(
        home_results.filter("visit IS NOT NULL"), locations, tile_spots
    )
    cross_tile_results = query_groups.cogroup(location_groups).applyInArrow(
        lambda left, right: _answer(left, right, tolerance), _RESULT_SCHEMA
    )
    candidates = home_results.filter("visit IS NULL AND NOT is_final").union(
        cross_tile_results
    )
    matches = materialize(_select_best_candidate(candidates, tolerance), "links")
    matches = matches.union(home_results.filter("is_final").select(matches.columns))

    shared_matches = (
        matches.filter("for_others").withColumnRenamed("id", "first").drop("order")
    )
    colocated_matches = skew_safe_join(
        places, shared_matches, _LOCATION_COLUMNS, where=col("id") != col("first")
    )
    output_columns = [
        "id",
        "parent",
        (col("arc") * EARTH_RADIUS_KM).alias("distance_km"),
        *keep,
    ]
    return (
        matches.filter("NOT for_others")
        .select(output_columns)
        .union(colocated_matches.select(output_columns))
    )


def _assign_location_tiles(places: DataFrame, tile_spots: int) -> tuple[DataFrame, int]:
    """Keep the top-ranked place per location and assign its ``tile``, a segment of a latitude strip."""
    num_places = places.count()
    tile_spots = max(tile_spots, num_places // MAX_TILES)
    num_strips = isqrt(num_places // tile_spots) + 1
    locations = (
        places.groupBy(_LOCATION_COLUMNS)
        .agg(
            F.min(struct(_RANK_COLUMNS)).alias("first"),
            (count("*") > 1).alias("has_others"),
        )
        .withColumn("strip", floor((col("latitude") + 90) / 181 * num_strips))
    )
    segment = expr(f"monotonically_increasing_id() div {tile_spots}")
    tile = (segment * num_strips + col("strip")).alias("tile")
    sorted_locations = sort_rows(locations, ["strip", "longitude", "latitude"])
    return (
        materialize(
            sorted_locations.select(tile, "first.*", *_LOCATION_COLUMNS, "has_others"),
            "spots",
        ),
        tile_spots,
    )


def _collect_tile_index(locations: DataFrame) -> pa.Table:
    """Collect each tile's bounding box and top-ranked location, sorted by that location's rank."""
    edges = [agg_fn(axis) for axis in _LOCATION_COLUMNS for agg_fn in (F.min, F.max)]
    top_location = F.min(struct(*_RANK_COLUMNS, *_LOCATION_COLUMNS)).alias("first")
    tiles = locations.groupBy("tile").agg(
        top_location, *[e.alias(name) for e, name in zip(edges, _BBOX_COLUMNS)]
    )
    return _sort_by_rank(tiles.select("tile", "first.*", *_BBOX_COLUMNS).toArrow())


def _group_queries_and_locations(
    queries: DataFrame, locations: DataFrame, block_size: int
) -> tuple[GroupedData, GroupedData]:
    """Salt each target tile's queries into bounded blocks, and replicate its locations to every block."""
    queries = queries.select(col("visit").alias("tile"), *_QUERY_COLUMNS)
    block_counts = checkpoint_and_measure(
        queries.groupBy("tile").agg(ceil(count("*") / block_size).alias("blocks"))
    )

    def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
        key = {"host": col("tile"), "block": salt}
        return (
            skew_safe_join(df, block_counts, ["tile"])
            .withColumns(key)
            .drop("tile", "blocks")
            .groupBy(*key)
        )

    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    return group_by_block(queries, pmod(xxhash64("id"), "blocks")), group_by_block(
        locations, all_salts
    )


def _select_best_candidate(candidates: DataFrame, tolerance: float) -> DataFrame:
    """Of each query's few candidates, select the highest-ranked within ``tolerance`` of the nearest."""
    query_window = Window.partitionBy("id", "for_others")
    return (
        candidates.withColumn("least", F.min("arc").over(query_window))
        .filter(col("arc") <= col("least") + tolerance)
        .withColumn(
            "turn", row_number().over(query_window.orderBy("parent_order", "parent"))
        )
        .filter(col("turn") == 1)
        .select(*_QUERY_COLUMNS, "parent", "arc")
    )


def _search_home_tile(
    locations: pa.Table, tile_index: pa.Table, tolerance: float
) -> pa.Table:
    """Return in-tile candidates for a tile's locations, and the other tiles that each must search."""
    locations = _sort_by_rank(locations)
    row_idx = np.append(
        np.arange(len(locations)), np.flatnonzero(locations["has_others"].to_numpy())
    )
    for_others = pa.array(np.arange(len(row_idx)) >= len(locations))
    queries = (
        locations.take(row_idx)
        .append_column("for_others", for_others)
        .select(_QUERY_COLUMNS)
    )
    query_idx, match_idx, distances = _search_tile(queries, locations, tolerance)
    bounds = np.full(len(row_idx), np.inf)
    np.minimum.at(bounds, query_idx, distances)

    # The tile's top-ranked location has no match here, so bound it using those of earlier tiles.
    home_idx = tile_index["tile"].index(locations["tile"][0]).as_py()
    bounds[0] = (
        angular_distances(_points(locations[:1]), _points(tile_index[:home_idx])).min()
        if home_idx
        else -np.inf
    )
    cross_query_idx, target_tile_idx = _find_candidate_tiles(
        queries, bounds + tolerance, tile_index, home_idx
    )
    cross_tile_queries = queries.take(cross_query_idx).append_column(
        "visit", tile_index["tile"].take(target_tile_idx)
    )
    is_final = (
        np.bincount(np.append(query_idx, cross_query_idx), minlength=len(row_idx))[
            query_idx
        ]
        == 1
    )
    candidates = _build_result_table(
        queries.take(query_idx), locations.take(match_idx), distances, is_final
    )
    return pa.concat_tables([candidates, cross_tile_queries], promote_options="default")


def _find_candidate_tiles(
    queries: pa.Table, bounds: np.ndarray, tile_index: pa.Table, home_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with the other tiles within its bound that contain a higher-ranked location."""
    boxes = np.array([tile_index[edge].to_numpy() for edge in _BBOX_COLUMNS])
    by_bound_desc = np.argsort(-bounds)
    preceding_counts = _count_preceding(queries, tile_index)
    query_boxes = np.array(
        [queries[axis].to_numpy() for axis in _LOCATION_COLUMNS]
    ).repeat(2, axis=0)
    num_in_range = np.searchsorted(
        -bounds[by_bound_desc],
        -min_box_angular_distances(boxes[:, home_idx], boxes),
        "right",
    )
    num_in_range[home_idx], pairs = 0, [np.zeros((2, 0), np.int64)]
    for tile_idx in np.flatnonzero(num_in_range):
        query_idx = by_bound_desc[: num_in_range[tile_idx]]
        is_near = (
            min_box_angular_distances(query_boxes[:, query_idx], boxes[:, tile_idx])
            <= bounds[query_idx]
        )
        query_idx = query_idx[is_near & (tile_idx < preceding_counts[query_idx])]
        pairs.append(np.array([query_idx, np.full_like(query_idx, tile_idx)]))
    return tuple(np.hstack(pairs))


def _answer(queries: pa.Table, locations: pa.Table, tolerance: float) -> pa.Table:
    queries = queries.select(_QUERY_COLUMNS)
    locations = _sort_by_rank(locations)
    query_idx, match_idx, distances = _search_tile(queries, locations, tolerance)
    return _build_result_table(
        queries.take(query_idx),
        locations.take(match_idx),
        distances,
        np.zeros(len(distances), bool),
    )


def _search_tile(
    queries: pa.Table, locations: pa.Table, tolerance: float
) -> list[np.ndarray]:
    preceding_counts = _count_preceding(queries, locations)
    candidate_batches = RankedKDTree(_points(locations)).contenders(
        _points(queries), preceding_counts, tolerance
    )
    return list(map(np.concatenate, zip(*candidate_batches)))


def _count_preceding(queries: pa.Table, locations: pa.Table) -> np.ndarray:
    """Count the locations ranked before each query. A location precedes its own ``for_others`` query."""
    order, ids = (
        np.concatenate([locations[n].to_numpy(), queries[n].to_numpy()])
        for n in _RANK_COLUMNS
    )
    tiebreaker = np.append(
        np.zeros(len(locations)), np.where(queries["for_others"].to_numpy(), 1, -1)
    )
    sorted_idx = np.lexsort((tiebreaker, ids, order))
    counts = np.empty(len(ids), np.int64)
    counts[sorted_idx] = np.cumsum(sorted_idx < len(locations))
    return counts[len(locations) :]


def _build_result_table(
    queries: pa.Table, parents: pa.Table, distances: np.ndarray, is_final: np.ndarray
) -> pa.Table:
    match_columns = {
        "parent_order": parents["order"],
        "parent": parents["id"],
        "arc": distances,
    }
    status_columns = {
        "visit": pa.nulls(len(distances), pa.int64()),
        "is_final": is_final,
    }
    return pa.table(
        {name: queries[name] for name in _QUERY_COLUMNS}
        | match_columns
        | status_columns
    )


def _sort_by_rank(locations: pa.Table) -> pa.Table:
    return locations.sort_by([(name, "ascending") for name in _RANK_COLUMNS])


def _points(locations: pa.Table) -> np.ndarray:
    return to_unit_vectors(*(locations[axis].to_numpy() for axis in _LOCATION_COLUMNS))
