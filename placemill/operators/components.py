"""Connected components of a graph of any size and shape."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.operators.spatial.linking import label_components
from placemill.storage.workspace import checkpoint

# Pickle by value: part of this module runs on executors, which may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges a task processes at a time, using about 100 MB.
EDGES_PER_BLOCK = 1 << 20

# Odd, so that multiplying by it permutes the 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with the ID of its ``component``'s representative node.

    ``edges`` is an edge list of two bigint columns. Each round contracts blocks of edges to stars,
    then merges each node into its lowest-ranked star centre under a new pseudo-random ranking. This
    removes a constant fraction of the nodes, so the number of rounds is logarithmic in the size of
    the graph, regardless of its diameter.
    """
    return _contract_nodes(edges.toDF("left", "right"), block_links, seed=1)


def _contract_nodes(edges: DataFrame, block_links: int, seed: int) -> DataFrame:
    edges = checkpoint_and_measure(edges.filter(col("left") != col("right")))
    num_blocks = max(1, -(-edges.rows // block_links))
    to_stars = partial(_contract_to_stars, block_links=block_links, seed=seed)
    stars = edges.table.coalesce(num_blocks).mapInArrow(
        to_stars, "node long, centre long, rank long"
    )
    if num_blocks == 1:
        return stars.select("node", col("centre").alias("component"))

    stars = checkpoint(stars)
    parents = checkpoint_and_measure(
        stars.groupBy("node").agg(min_by("centre", "rank").alias("parent"))
    )
    left_relabelled = skew_safe_join(stars, parents, ["node"]).selectExpr(
        "centre AS node", "parent AS left"
    )
    contracted_edges = skew_safe_join(
        left_relabelled.distinct(), parents, ["node"]
    ).select(
        least("left", "parent").alias("left"), greatest("left", "parent").alias("right")
    )
    parent_components = _contract_nodes(
        contracted_edges.distinct(), block_links, seed + 1
    ).toDF("parent", "component")
    return skew_safe_join(parents.table, parent_components, ["parent"], "left").select(
        "node", coalesce("component", "parent").alias("component")
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], block_links: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node of a block to the lowest-ranked node reachable within that block."""
    for block in _blocks(batches, block_links):
        endpoints = np.concatenate([column.to_numpy() for column in block.columns])
        ranks, first_indexes, inverse = np.unique(
            _pseudorandom_rank(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indexes]
        centres = label_components(np.arange(len(nodes)), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "centre": nodes[centres], "rank": ranks[centres]}
        )


def _blocks(batches: Iterator[pa.RecordBatch], block_size: int) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= block_size:
            table = pa.Table.from_batches(buffer)
            buffer = table[block_size:].to_batches()
            yield table[:block_size]
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _pseudorandom_rank(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node IDs to pseudo-random ranks. Each step is invertible, so there are no collisions."""
    bits = nodes.view(np.uint64)
    for _ in range(2):
        bits = (bits + np.uint64(seed)) * _HASH_MULTIPLIER
        bits ^= bits >> np.uint64(32)
    return bits.view(np.int64)
