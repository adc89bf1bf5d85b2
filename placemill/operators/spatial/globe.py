"""Executor-side nearest-neighbour search of ranked points on a sphere. Distances are in radians."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle by value so this module runs on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Well above the floating-point error of an angular distance.
ARC_TOLERANCE = 1e-14
# Number of queries that traverse the tree in one vectorized batch.
_QUERIES_PER_BLOCK = 8192


def to_unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Convert coordinates in degrees to Cartesian unit vectors of shape ``(3, n)``."""
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.array(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def angular_distances(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the angles between unit vectors, numerically stable for small and large angles."""
    return 2 * np.arctan2(np.sqrt(_squared_norm(u - v)), np.sqrt(_squared_norm(u + v)))


def min_box_angular_distances(boxes_a: np.ndarray, boxes_b: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance between (south, north, west, east) bounding boxes."""
    (south_a, north_a, west_a, east_a), (south_b, north_b, west_b, east_b) = np.radians(
        boxes_a
    ), np.radians(boxes_b)
    direct_gap = np.maximum(west_b - east_a, west_a - east_b)
    lon_span = np.maximum(east_b - west_a, east_a - west_b)
    lon_gap = np.clip(np.minimum(direct_gap, 2 * np.pi - lon_span), 0, np.pi / 2)
    meridian_distance = np.sin(lon_gap) * np.minimum(np.cos(south_a), np.cos(north_a))
    return (
        np.maximum(np.maximum(south_b - north_a, south_a - north_b), meridian_distance)
        - ARC_TOLERANCE
    )


class RankedKDTree:
    """A k-d tree over points sorted by rank, where each node stores its minimum point index.

    A query only matches points with an index below its limit. Each batch of queries traverses the
    tree level by level, pruning the nodes that cannot improve a query's result.
    """

    def __init__(self, points: np.ndarray):
        self._points, self._levels = points, []
        num_points = points.shape[1]
        # Pad to a power of two by repeating points, so all nodes in a level have the same size.
        point_ids = np.arange(1 << (num_points - 1).bit_length())[None] % num_points
        while True:
            node_points = points[:, point_ids]
            box_min = node_points.min(axis=2)
            box_max = node_points.max(axis=2)
            self._levels.append((box_min, box_max, point_ids.min(axis=1)))
            if point_ids.shape[1] == 1:
                break
            split_coords = node_points[
                (box_max - box_min).argmax(axis=0), np.arange(len(point_ids))
            ]
            split_order = split_coords.argpartition(point_ids.shape[1] // 2, axis=1)
            point_ids = np.take_along_axis(point_ids, split_order, axis=1).reshape(
                2 * len(point_ids), -1
            )

    def contenders(
        self, queries: np.ndarray, limits: np.ndarray, tie_tolerance: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query index, point index, distance) for nearest neighbours and tie candidates.

        A tie candidate is at most ``tie_tolerance`` further away and outranks every closer point.
        """
        for start in range(0, len(limits), _QUERIES_PER_BLOCK):
            query_ids = start + np.flatnonzero(
                limits[start : start + _QUERIES_PER_BLOCK] > 0
            )
            nearest_ids = self._nearest(queries[:, query_ids], limits[query_ids])
            min_distances = angular_distances(
                queries[:, query_ids], self._points[:, nearest_ids]
            )
            yield query_ids, nearest_ids, min_distances
            radius = min_distances + tie_tolerance
            while len(query_ids):
                candidate_ids = self._first_within(
                    queries[:, query_ids], nearest_ids, radius
                )
                query_ids, candidate_ids, nearest_ids = (
                    ids[candidate_ids < nearest_ids]
                    for ids in (query_ids, candidate_ids, nearest_ids)
                )
                distances = angular_distances(
                    queries[:, query_ids], self._points[:, candidate_ids]
                )
                yield query_ids, candidate_ids, distances
                radius = np.nextafter(distances, -1)

    def _nearest(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        best_sq_dists = np.full(len(limits), np.inf)
        nearest_ids = np.zeros_like(limits)
        query_ids = np.arange(len(limits))
        nodes = np.zeros_like(limits)
        for box_min, box_max, min_point_ids in self._levels:
            is_eligible = min_point_ids[nodes] < limits[query_ids]
            query_ids = query_ids[is_eligible]
            nodes = nodes[is_eligible]
            query_points = queries.take(query_ids, axis=1)
            candidate_ids = min_point_ids[nodes]
            sq_dists = _squared_norm(
                query_points - self._points.take(candidate_ids, axis=1)
            )
            np.minimum.at(best_sq_dists, query_ids, sq_dists)
            is_best = sq_dists == best_sq_dists[query_ids]
            nearest_ids[query_ids[is_best]] = candidate_ids[is_best]
            query_ids, nodes = _expand_child_nodes(
                query_ids,
                nodes,
                _squared_distance_to_box(query_points, box_min, box_max, nodes)
                < best_sq_dists[query_ids],
            )
        return nearest_ids

    def _first_within(
        self, queries: np.ndarray, limits: np.ndarray, radius: np.ndarray
    ):
        best_ids = limits.copy()
        max_sq_dists = (2 * np.sin(np.clip(radius, 0, np.pi) / 2) + ARC_TOLERANCE) ** 2
        query_ids = np.arange(len(limits))
        nodes = np.zeros_like(limits)
        for box_min, box_max, min_point_ids in self._levels:
            is_eligible = min_point_ids[nodes] < best_ids[query_ids]
            query_ids = query_ids[is_eligible]
            nodes = nodes[is_eligible]
            query_points = queries.take(query_ids, axis=1)
            candidate_ids = min_point_ids[nodes]
            matches = np.flatnonzero(
                _squared_norm(query_points - self._points.take(candidate_ids, axis=1))
                <= max_sq_dists[query_ids]
            )
            matches = matches[
                angular_distances(
                    query_points[:, matches], self._points[:, candidate_ids[matches]]
                )
                <= radius[query_ids[matches]]
            ]
            np.minimum.at(best_ids, query_ids[matches], candidate_ids[matches])
            query_ids, nodes = _expand_child_nodes(
                query_ids,
                nodes,
                _squared_distance_to_box(query_points, box_min, box_max, nodes)
                <= max_sq_dists[query_ids],
            )
        return best_ids


def _expand_child_nodes(
    query_ids: np.ndarray, nodes: np.ndarray, should_expand: np.ndarray
):
    return (
        np.repeat(query_ids[should_expand], 2),
        (2 * nodes[should_expand, None] + [0, 1]).ravel(),
    )


def _squared_distance_to_box(
    points: np.ndarray, box_min: np.ndarray, box_max: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return _squared_norm(
        points
        - np.clip(points, box_min.take(nodes, axis=1), box_max.take(nodes, axis=1))
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=0)
