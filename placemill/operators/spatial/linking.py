"""Executor-side connected components for small in-memory graphs."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle by value so this module runs on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's minimum id, given undirected ``src``-``dst`` edges."""
    node_ids = np.unique(np.concatenate([nodes, src, dst]))
    src = node_ids.searchsorted(src)
    dst = node_ids.searchsorted(dst)
    parent = np.arange(len(node_ids))
    while (parent[src] != parent[dst]).any():
        edge_roots = parent[src], parent[dst]
        np.minimum.at(parent, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return node_ids[parent[node_ids.searchsorted(nodes)]]


def label_grid_components(
    nodes: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Apply :func:`label_components` to grid cells, each connected to its eight neighbours."""
    x, y = x - x.min(), y - y.min() + 1
    index_grid = np.full((x.max() + 2, y.max() + 2), -1)
    index_grid[x, y] = np.arange(len(nodes))
    neighbours = np.stack(
        [index_grid[x + dx, y + dy] for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))]
    )
    return label_components(
        nodes, nodes[np.nonzero(neighbours >= 0)[1]], nodes[neighbours[neighbours >= 0]]
    )
