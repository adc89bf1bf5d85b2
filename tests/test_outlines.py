"""Tests for convex hulls."""

import random
from itertools import permutations

import pytest

from placemill.jobs.outlines import write_region_outlines
from placemill.operators.spatial.outlines import compute_convex_hulls
from placemill.sources.tables import SCHEMAS
from tests.helpers import rows


def is_hull_edge(a, b, points):
    """Return whether all points lie on or to the left of the segment from ``a`` to ``b``."""

    def cross(p):
        return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])

    return all(
        cross(p) > 0 or (cross(p) == 0 and min(a, b) <= p <= max(a, b)) for p in points
    )


@pytest.mark.parametrize("part_rows", [7, 1000])
def test_hull_edges_match_brute_force(table, as_if_large, part_rows):
    rng = random.Random(1)
    groups = [
        [(rng.randrange(n), rng.randrange(9)) for _ in range(3 * n)]
        for n in range(2, 30)
    ]
    points = table(
        "g int, x int, y int",
        [(g, *p) for g, group in enumerate(groups) for p in group],
    )
    hulls = rows(compute_convex_hulls(points, ["g"], "x", "y", part_rows))
    for (_, vertices), group in zip(hulls, groups, strict=True):
        edges = {
            (a, b) for a, b in permutations(set(group), 2) if is_hull_edge(a, b, group)
        }
        assert set(zip(vertices, vertices[1:] + vertices[:1])) == edges


def test_region_outlines_for_triangle_line_and_point(table, output):
    regions = {
        "t": [(1, 1, 1), (3, 5, 1), (None, 1, 4), (-1, 2, 2), (9, 0, 0), (9, 91, 0)],
        "l": [(0, 1, 1), (0, 7, 9), (0, 4, 5)],
        None: [(5, 0, 3)] * 2,
    }
    cities = [
        (0, "aa", "", "", code, *place)
        for code, places in regions.items()
        for place in places
    ]
    assert rows(write_region_outlines(table(SCHEMAS["cities"], cities), output)) == [
        ("AA", "", 2, 0, 0, 0, 3, [(0, 3)]),
        ("AA", "L", 3, 0, 20, None, None, [(1, 1), (7, 9)]),
        ("AA", "T", 4, 6, 12, 4, 1, [(1, 1), (5, 1), (1, 4)]),
    ]
