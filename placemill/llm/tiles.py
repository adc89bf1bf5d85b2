"""Tiled vector storage: vectors are written once, and tasks read tiles by id.

Comparing each tile with many others through a shuffle would replicate every vector once per tile
pair. Instead, Spark sorts the vectors and writes them to shared storage, one Parquet directory per
tile, and joins only a small tile catalog. Each task keeps one tile in memory and reads a stripe
(a list of candidate tiles) sequentially. Disk usage is therefore linear in the input size, and a
failed task can simply be retried.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    expr,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from placemill.functions.columns import ColumnOrName
from placemill.operators.ordering import sort_rows
from placemill.operators.small_tables import (
    MeasuredTable,
    skew_safe_join,
    checkpoint_and_measure,
)
from placemill.sources.trees import locate
from placemill.storage.files import file_uri, read_parquet
from placemill.storage.workspace import scratch_path

# Each task holds two tiles in memory, plus a few working copies.
TILE_BYTES = 16 << 20
# Maximum tiles per stripe, which limits the work lost when a task fails.
TILES_PER_STRIPE = 128
_TASKS_PER_CORE = 2
_MAX_TASKS = 100_000


class Tiles(NamedTuple):
    """Stored ``rows``, and a ``catalog`` with the ``dimensions`` and ``summary`` of each tile."""

    uri: str
    rows: DataFrame
    catalog: MeasuredTable


def write_tiles(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    aggregates: Sequence[Column],
    tile_bytes: int,
) -> Tiles:
    """Sort rows by ``dimensions`` and ``order_by``, assign ``node`` ids, and write them as tiles.

    Each tile's summary is a struct of its ``tile`` id and the given ``aggregates``.
    """
    spark = df.sparkSession
    tiled = (
        sort_rows(df, ["dimensions", *order_by])
        .withColumn("node", monotonically_increasing_id())
        .withColumn(
            "tile", expr(f"node div greatest({tile_bytes} div (8 * dimensions + 8), 1)")
        )
    )
    path = scratch_path(spark, "tiles")
    tiled.write.partitionBy("dimensions", "tile").parquet(path)
    stored = read_parquet(spark, tiled.schema, path)
    catalog = stored.groupBy("dimensions", "tile").agg(
        struct("tile", *aggregates).alias("summary")
    )
    return Tiles(
        file_uri(spark, path), stored, checkpoint_and_measure(catalog.drop("tile"))
    )


def distribute_stripes(query_tiles: Tiles, candidate_tiles: Tiles) -> DataFrame:
    """Partition work items of ``dimensions``, an ``own`` tile summary and a list of ``partners``.

    Candidate tiles are assigned to stripes round-robin and keep their order within each stripe.
    Uses as few stripes as will keep all cores busy, subject to ``TILES_PER_STRIPE``.
    """
    num_cores = query_tiles.rows.sparkSession.sparkContext.defaultParallelism
    num_query_tiles, num_candidate_tiles = (
        max(tiles.catalog.rows, 1) for tiles in (query_tiles, candidate_tiles)
    )
    target_stripes = max(
        -(-num_cores * _TASKS_PER_CORE // num_query_tiles),
        -(-num_candidate_tiles // TILES_PER_STRIPE),
    )
    num_stripes = min(target_stripes, num_candidate_tiles)
    tile_rank = row_number().over(
        Window.partitionBy("dimensions").orderBy("summary.tile")
    )
    stripes = (
        candidate_tiles.catalog.table.withColumn("stripe", tile_rank % num_stripes)
        .groupBy("dimensions", "stripe")
        .agg(sort_array(collect_list("summary")).alias("partners"))
    )
    work_items = skew_safe_join(
        query_tiles.catalog.table, stripes, ["dimensions"]
    ).withColumnRenamed("summary", "own")
    return work_items.drop("stripe").repartition(
        min(num_query_tiles * num_stripes, _MAX_TASKS)
    )


def read_tile(
    uri: str, dimensions: int, tile_id: int, columns: Sequence[str]
) -> pa.Table:
    """Read ``node`` and the given columns of one tile on an executor, sorted by ``node``."""
    tile_uri = f"{uri}/dimensions={dimensions}/tile={tile_id}"
    return read_parquet_folder(tile_uri, ["node", *columns]).sort_by("node")


def read_parquet_folder(uri: str, columns: Sequence[str] | None = None) -> pa.Table:
    """Read a small directory of Parquet files on an executor."""
    filesystem, path = locate(uri)
    options = {"filesystem": filesystem, "partitioning": None, "use_threads": False}
    return pq.read_table(path, columns=columns, **options)
