"""Exact top-k maximum inner product search (MIPS) for large sets of queries and vectors.

Vectors and queries are both sorted by norm and stored as tiles. Each task loads one query tile and
scans a stripe of vector tiles in descending norm order, as described in
:mod:`placemill.llm.norm_buckets`. It stops early once the remaining norms are too small to affect
the result, and emits only ``k`` rows per query. Neither side is broadcast or replicated in a
shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, lit, row_number, sqrt

from placemill.llm.norm_buckets import TopKInnerProducts, Vectors
from placemill.llm.tiles import (
    TILE_BYTES,
    Tiles,
    distribute_stripes,
    read_tile,
    write_tiles,
)
from placemill.llm.vectors import as_matrix, select_integer_vectors

_MATCH_SCHEMA = "node long, query_id long, id long, score long"


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    embedding: str = "embedding",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``key`` and ``score``.

    Both inputs need an integer ``key`` and an integer ``embedding``, as produced by
    ``vectors.quantize``. The score is the inner product and saturates at the 64-bit limits. Ranks
    start at 1, and ties are broken by the smaller id. A query never matches its own id, and gets
    fewer than ``k`` rows if there are not enough candidates.

    Rows with a null id, vector or component are skipped. Vectors may have any dimension, and each
    query is compared only with vectors of its own dimension. Duplicate rows count separately, both
    as queries and as matches. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_tiles, vector_tiles = (
        _write_tiles_by_norm(df, key, embedding, tile_bytes)
        for df in (queries, vectors)
    )
    search = partial(
        _search_stripes, asked=query_tiles.uri, searched=vector_tiles.uri, k=k
    )
    rank_window = Window.partitionBy("node").orderBy(desc("score"), "id")
    return (
        distribute_stripes(query_tiles, vector_tiles)
        .mapInArrow(search, _MATCH_SCHEMA)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(key), "score")
    )


def _write_tiles_by_norm(
    df: DataFrame, key: str, embedding: str, tile_bytes: int
) -> Tiles:
    vectors = select_integer_vectors(df, embedding, col(key).cast("bigint").alias("id"))
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    vectors = vectors.filter(col("id").isNotNull()).withColumn(
        "length", sqrt(squared_norm)
    )
    max_norm = F.max("length").alias("longest")
    return write_tiles(vectors, [desc("length"), "id"], [max_norm], tile_bytes)


def _search_stripes(
    batches: Iterator[pa.RecordBatch], asked: str, searched: str, k: int
) -> Iterator[pa.RecordBatch]:
    for work_item in (row for batch in batches for row in batch.to_pylist()):
        nodes, queries = _read(asked, work_item["dimensions"], work_item["own"]["tile"])
        top_k = TopKInnerProducts(queries, k)
        for candidate_tile in work_item["partners"]:
            if not len(top_k.open_queries(candidate_tile["longest"])):
                break
            top_k.search(
                _read(searched, work_item["dimensions"], candidate_tile["tile"])[1]
            )
        query_indices, ids, scores = top_k.matches()
        columns = {
            "node": nodes[query_indices],
            "query_id": queries.ids[query_indices],
            "id": ids,
            "score": scores,
        }
        yield pa.record_batch(columns)


def _read(uri: str, dimensions: int, tile_id: int) -> tuple[np.ndarray, Vectors]:
    table = read_tile(uri, dimensions, tile_id, ["id", "vector", "length"])
    nodes, ids, norms = (table[name].to_numpy() for name in ("node", "id", "length"))
    return nodes, Vectors(ids, as_matrix(table["vector"]), norms)
