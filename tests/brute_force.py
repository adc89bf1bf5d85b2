"""Brute-force reference implementations for verifying the optimized algorithms."""

from itertools import combinations
from math import fsum


def squared(point_a, point_b):
    """Return the squared Euclidean distance between two points."""
    return sum((a - b) * (a - b) for a, b in zip(point_a, point_b))


def nearest(value, centers):
    """Return the centre nearest to a scalar or a point, breaking ties by the lower centre."""
    if isinstance(value, tuple):
        return min(centers, key=lambda center: (squared(value, center), center))
    return min(centers, key=lambda center: (abs(value - center), center))


def seeds(values, k):
    """Return the first ``k`` distinct values, sorted in ascending order."""
    return sorted(list(dict.fromkeys(values))[:k])


def fit(values, centers, tol=0.0, max_iter=100):
    """Run k-means, snapping each mean to its nearest member; return the centres per iteration."""
    history = []
    while len(history) < max_iter:
        clusters = {center: [] for center in centers}
        for value in values:
            clusters[nearest(value, centers)].append(value)
        updated = [
            nearest(_mean(members), members) if members else center
            for center, members in clusters.items()
        ]
        history.append(sorted(updated))
        if updated == centers or (
            tol and all(abs(a - b) <= tol for a, b in zip(updated, centers))
        ):
            break
        centers = history[-1]
    return history


def sizes(values, centers):
    """Count the values assigned to each centre."""
    labels = [nearest(value, centers) for value in values]
    return [labels.count(center) for center in centers]


def min_squared_error(values, k):
    """Return the minimum squared error over all splits of the sorted values into ``k`` segments."""
    values = sorted(values)

    def squared_error(segment):
        mean = _mean(segment)
        return fsum((value - mean) ** 2 for value in segment)

    return min(
        sum(
            squared_error(values[a:b])
            for a, b in zip((0, *splits), (*splits, len(values)))
        )
        for splits in combinations(range(1, len(values)), k - 1)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def connected_cell_groups(cells):
    """Return the connected components of grid cells, using 8-connectivity."""
    unvisited, groups = set(cells), []
    while unvisited:
        group = [unvisited.pop()]
        for x, y in group:
            neighbors = {
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbors
            group.extend(neighbors)
        groups.append(set(group))
    return groups


def _mean(values):
    if isinstance(values[0], tuple):
        return tuple(map(_mean, zip(*values)))
    return fsum(values) / len(values)
