"""Tests for connected components."""

import random
from itertools import pairwise

import pytest

from placemill.operators.components import connected_components
from tests import brute_force


@pytest.mark.parametrize("block_links", [40, 10_000])
def test_matches_brute_force_on_chain_star_and_random_graphs(table, block_links):
    rng = random.Random(1)
    edges = [*pairwise(range(400)), *((-1, leaf) for leaf in range(-300, -1)), (5, 5)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(250)]
    rng.shuffle(edges)
    actual = dict(
        connected_components(table("a bigint, b bigint", edges), block_links).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual.keys() == expected.keys()
    assert all(actual[node] in component for node, component in expected.items())
    assert len(set(actual.values())) == len(set(expected.values()))
