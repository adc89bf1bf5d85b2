"""Tests for finding the nearest larger place and for subtree totals over the resulting tree."""

import numpy as np
import pytest

from placemill.operators.forests import subtree_totals
from placemill.operators.spatial.precedence import find_nearest_preceding
from tests.helpers import counted_shuffles, rows

PLACE_SCHEMA = "id bigint, order bigint, latitude double, longitude double"


def haversine_km(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    (lat, lon), (lats, lons) = np.radians(point), np.radians(others).T
    lon_term = np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.sin((lats - lat) / 2) ** 2 + lon_term))


def test_parents_match_brute_force_across_tiles_poles_and_antimeridian(
    table, as_if_large
):
    rng = np.random.default_rng(1)
    points = rng.permutation(
        np.vstack(
            [
                rng.uniform([-90, -180], [90, 180], (400, 2)),
                rng.uniform([10, 179], [12, 180], (150, 2))
                * rng.choice([-1, 1], (150, 2)),
                rng.integers([-2, -4], [3, 5], (200, 2)) * 45.0,
                # A cluster a few millimetres wide, where most distances tie, and many duplicates.
                rng.normal([48, 2], 2e-8, (250, 2)),
                np.tile([48.0, 2.0], (500, 1)),
            ]
        )
    )
    places = table(
        PLACE_SCHEMA, [(n, n // 7, *point) for n, point in enumerate(points.tolist())]
    )
    actual = rows(find_nearest_preceding(places, tile_spots=40))
    assert [row[0] for row in actual] == list(range(1, len(points)))
    for place_id, parent, distance in actual:
        distances = haversine_km(points[place_id], points[:place_id])
        assert parent == np.argmax(distances <= distances.min() + 1e-6)
        assert distance == pytest.approx(distances[parent], abs=1e-8)


def test_subtree_totals_handle_long_chains_and_high_fan_out(table):
    parents = [None, *range(40), *[20] * 100, None, 141]
    nodes = table(
        "id bigint, parent bigint, v bigint", [(n, p, n) for n, p in enumerate(parents)]
    )
    depths = [0] * len(parents)
    totals = list(range(len(parents)))
    for node_id in range(len(parents)):
        ancestor = parents[node_id]
        while ancestor is not None:
            depths[node_id], totals[ancestor] = (
                depths[node_id] + 1,
                totals[ancestor] + node_id,
            )
            ancestor = parents[ancestor]
    assert rows(subtree_totals(nodes, ["v"])) == list(
        zip(range(len(parents)), depths, totals)
    )


def test_deep_tree_is_not_reshuffled_for_each_doubling_of_depth(spark, table):
    num_nodes = 5000
    chain = [(n, n - 1 if n else None, 1) for n in range(num_nodes)]
    with counted_shuffles(spark) as shuffle_metrics:
        totals = rows(
            subtree_totals(table("id bigint, parent bigint, v bigint", chain), ["v"])
        )
    assert totals == [(n, n, num_nodes - n) for n in range(num_nodes)]
    assert 0 < shuffle_metrics["rows"] < 3 * num_nodes


def test_subtree_totals_are_exact_when_most_edges_cross_blocks(table, as_if_large):
    rng = np.random.default_rng(1)
    parents = [
        int(rng.integers(max(0, n - 30), n)) if n % 150 else None for n in range(300)
    ]
    nodes = table(
        "id bigint, parent bigint, v int", [(n, p, -n) for n, p in enumerate(parents)]
    )
    depths = [0] * 300
    totals = [-n for n in range(300)]
    for node_id, ancestor in enumerate(parents):
        while ancestor is not None:
            depths[node_id], totals[ancestor] = (
                depths[node_id] + 1,
                totals[ancestor] - node_id,
            )
            ancestor = parents[ancestor]
    result = subtree_totals(nodes, ["v"], keep=["parent"], block_nodes=20)
    assert rows(result) == list(zip(range(300), depths, totals, parents))


def test_cycle_is_rejected(table):
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(table("id bigint, parent bigint", [(1, 1)]), [])
