"""An exact nearest-neighbour join in which both sides may be large.

If the sites are measured to fit within the broadcast limit, they are broadcast and the points are
matched without a shuffle. Otherwise the plane is recursively partitioned into tiles. Each tile
inherits its parent's candidate sites and prunes those that can't be nearest to any location in it,
until its candidates fit in one task. Dense areas get small tiles and empty ones stay large, and
there is no distance cutoff. Tiles with many points are salted to mitigate skew.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from placemill.functions.geometry import squared_distance
from placemill.operators.small_tables import (
    skew_safe_join,
    broadcast_if_small,
    checkpoint_and_measure,
)
from placemill.operators.spatial.search import (
    MATCH_SCHEMA,
    match_batches,
    match_block,
    may_be_nearest,
)
from placemill.storage.workspace import materialize

# Limits on the rows that a single search holds in memory.
POINTS_PER_BLOCK = 1_000_000
MAX_SITES_PER_TILE = 250_000

# Half-width of the root tile, centred on the origin. Powers of two keep tile boundaries exact.
EXTENT = 256.0
_SPLITS_PER_AXIS = 4
# Smaller tiles are below double precision, so splitting further would not prune any more sites.
_MIN_TILE_SIDE = 2.0**-41

# Tiles are keyed by their centre, which is unique across tile sizes.
TILE_KEY = ["_mx", "_my"]


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    points_per_block: int = POINTS_PER_BLOCK,
    tile_sites: int = MAX_SITES_PER_TILE,
) -> DataFrame:
    """Return each point's ``id``, its nearest ``site`` and the ``distance`` between them.

    Both inputs need a unique bigint ``id`` and double columns ``x`` and ``y`` with absolute values
    below ``EXTENT``, which holds for degrees. Ties are broken by the lowest site id. If there are
    no sites, ``site`` and ``distance`` are null.
    """
    points = points.select("id", "x", "y")
    unique_sites = checkpoint_and_measure(
        sites.groupBy("x", "y").agg(F.min("id").alias("id"))
    )
    if not unique_sites.rows:
        return points.selectExpr(
            "id", "bigint(NULL) AS site", "double(NULL) AS distance"
        )
    if not unique_sites.is_small:
        return _match_tiles(
            *partition_into_tiles(points, unique_sites.table, tile_sites),
            points_per_block,
        )
    broadcast_sites = points.sparkSession.sparkContext.broadcast(
        unique_sites.table.toArrow()
    )
    return points.mapInArrow(
        lambda batches: match_batches(batches, broadcast_sites.value, points_per_block),
        MATCH_SCHEMA,
    )


def partition_into_tiles(
    points: DataFrame, sites: DataFrame, max_sites: int, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Assign each point a ``TILE_KEY``, and replicate each site to the tiles where it may be nearest.

    Tiles are split until none has more than ``max_sites`` sites. Each ``by`` group is tiled separately.
    """
    leaf_dfs, side, tile_key = [], 2 * EXTENT, [*by, *TILE_KEY]
    # The root's centre is always 0, but using a literal would optimize away the join keys below.
    root_key = {
        name: floor(col(axis) / side + 0.5) * side for name, axis in zip(TILE_KEY, "xy")
    }
    points = points.withColumns(root_key)
    candidates = sites.withColumns(root_key)
    while side > _MIN_TILE_SIDE:
        oversized_tiles = checkpoint_and_measure(
            candidates.groupBy(tile_key).count().filter(col("count") > max_sites)
        )
        if not oversized_tiles.rows:
            break
        side /= _SPLITS_PER_AXIS
        leaf_dfs.append(skew_safe_join(candidates, oversized_tiles, tile_key, "anti"))
        candidates = _subdivide_tiles(
            skew_safe_join(candidates, oversized_tiles, tile_key, "semi"), side, by
        )
        refined_key = {
            name: when(col("count").isNull(), col(name)).otherwise(center)
            for name, center in _tile_center_columns(side).items()
        }
        points = (
            skew_safe_join(points, oversized_tiles, tile_key, "left")
            .withColumns(refined_key)
            .drop("count")
        )
    return points, reduce(DataFrame.unionByName, leaf_dfs, candidates)


def _tile_center_columns(side: float) -> dict[str, Column]:
    return {
        name: (floor(col(axis) / side) + 0.5) * side
        for name, axis in zip(TILE_KEY, "xy")
    }


def _subdivide_tiles(
    candidates: DataFrame, side: float, by: Sequence[str]
) -> DataFrame:
    """Split tiles into children of width ``side``, pruning sites against each child's most central one."""
    offsets = [(i - (_SPLITS_PER_AXIS - 1) / 2) * side for i in range(_SPLITS_PER_AXIS)]
    child_centers = [
        struct(
            *[
                (col(name) + offset).alias(name)
                for name, offset in zip(TILE_KEY, xy_offsets)
            ]
        )
        for xy_offsets in product(offsets, repeat=2)
    ]
    children = candidates.select(*by, "id", "x", "y", inline(array(*child_centers)))
    center_dist_sq = squared_distance(["x", "y"], TILE_KEY)
    anchors = children.groupBy(*by, *TILE_KEY).agg(
        min_by("x", center_dist_sq).alias("_ax"),
        min_by("y", center_dist_sq).alias("_ay"),
    )
    site, anchor, center = (
        [col(n) for n in names] for names in ("xy", ["_ax", "_ay"], TILE_KEY)
    )
    is_candidate = may_be_nearest(site, anchor, center, (side / 2, side / 2), F.abs)
    child_candidates = skew_safe_join(children, anchors, [*by, *TILE_KEY]).filter(
        is_candidate
    )
    return materialize(child_candidates.select(children.columns), "tiles")


def _match_tiles(
    points: DataFrame, candidates: DataFrame, points_per_block: int
) -> DataFrame:
    """Salt each tile's points into blocks, and match every block against the tile's candidate sites."""
    block_counts = points.groupBy(*TILE_KEY).agg(
        ceil(count("*") / points_per_block).alias("_blocks")
    )
    block_counts = broadcast_if_small(block_counts)

    def group_by_block(df: DataFrame, salt: Column) -> GroupedData:
        key = {"_tile_x": col("_mx"), "_tile_y": col("_my"), "_block": salt}
        salted_df = df.join(block_counts, TILE_KEY).withColumns(key)
        return salted_df.select(*key, "id", "x", "y").groupBy(*key)

    return (
        group_by_block(points, pmod(xxhash64("id"), "_blocks"))
        .cogroup(
            group_by_block(candidates, explode(sequence(lit(0), col("_blocks") - 1)))
        )
        .applyInArrow(match_block, MATCH_SCHEMA)
    )
