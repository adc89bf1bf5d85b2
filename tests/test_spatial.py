"""Tests for neighbor searches and connected areas, checked against brute-force results."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.operators.spatial import grid, radius, search
from placemill.operators.spatial.nearest import find_nearest_site
from tests import brute_force
from tests.helpers import executed_plan, rows

POINT_SCHEMA = "id bigint, x double, y double"


def brute_force_nearest(points, sites):
    matches = []
    for point_id, *point in points:
        squared_distance, site_id = min(
            (brute_force.squared(point, site), i) for i, *site in sites
        )
        matches.append((point_id, site_id, math.sqrt(squared_distance)))
    return sorted(matches)


def generate_skewed_points(seed, size):
    """Generate points: about a third identical, a third on a grid with many ties, the rest uniform."""
    rng = random.Random(seed)
    samplers = [
        lambda: (10.0, 20.0),
        lambda: (rng.randrange(-8, 8) / 2, rng.randrange(-8, 8) / 2),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [(i, *rng.choice(samplers)()) for i in rng.sample(range(-size, size), size)]


coordinates = st.one_of(st.integers(-3, 3).map(float), st.floats(-180, 180))
places = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=25)


@given(places, places)
def test_batch_search_never_prunes_nearest_site(points, sites):
    points, sites = (
        [(-i, *xy) for i, xy in enumerate(side)] for side in (points, sites)
    )
    arrow_tables = [
        pa.table(list(zip(*side)), names=["id", "x", "y"]) for side in (points, sites)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "_MEASURED_AT_ONCE", 2)
        matches = pa.Table.from_batches(
            search.match_batches(arrow_tables[0].to_batches(4), arrow_tables[1], 10)
        )
    assert sorted(zip(*matches.to_pydict().values())) == brute_force_nearest(
        points, sites
    )


def test_small_site_table_is_searched_without_shuffling_points(table):
    points = generate_skewed_points(1, 900)
    sites = generate_skewed_points(2, 300)
    matched_df = find_nearest_site(
        table(POINT_SCHEMA, points), table(POINT_SCHEMA, sites)
    )
    assert rows(matched_df) == brute_force_nearest(points, sites)
    assert "Exchange" not in executed_plan(matched_df)


def test_large_site_table_is_searched_by_tile_with_skewed_tiles_split(
    table, as_if_large
):
    points = generate_skewed_points(3, 900) + [(5000, 90.0, 180.0), (5001, -0.0, 0.0)]
    sites = generate_skewed_points(4, 300)
    matched_df = find_nearest_site(
        table(POINT_SCHEMA, points), table(POINT_SCHEMA, sites), 100, tile_sites=40
    )
    assert rows(matched_df) == brute_force_nearest(points, sites)
    assert "FlatMapCoGroupsInArrow" in executed_plan(matched_df)


def test_points_are_kept_when_site_table_is_empty(table):
    assert rows(
        find_nearest_site(table(POINT_SCHEMA, [(1, 0, 0)]), table(POINT_SCHEMA, []))
    ) == [(1, None, None)]


@pytest.mark.parametrize("tile_side", [1, 4, 1000])
def test_area_ids_match_connected_components_across_tiles(table, tile_side):
    rng = random.Random(tile_side)
    diagonal_cells = {(i, 100 - i) for i in range(-60, 60)}
    random_cells = {
        (rng.randrange(-15, 15), rng.randrange(-15, 15)) for _ in range(420)
    }
    cell_ids = dict(zip(diagonal_cells | random_cells, rng.sample(range(10_000), 1000)))
    cells = table(
        "x bigint, y bigint, cell bigint", [(*xy, i) for xy, i in cell_ids.items()]
    )
    expected = [
        (cell_ids[xy], min(map(cell_ids.get, component)))
        for component in brute_force.connected_cell_groups(cell_ids)
        for xy in component
    ]
    assert rows(grid.with_area_id(cells, tile_side).select("cell", "area")) == sorted(
        expected
    )


def test_radius_includes_boundary_only_if_inclusive_and_excludes_nan(table):
    points = table(
        "x double, y double", [(0, 0), (3, 3), (3, 4), (5, 5), (math.nan, 0), (None, 0)]
    )
    expected_shares = [(False, 2, 4, 6, 2 / 6), (True, 3, 3, 6, 3 / 6)]
    assert rows(radius.radius_share(points, "x", "y", 5)) == expected_shares
    assert rows(radius.filter_within_radius(points, "x", "y", 5)) == [(0, 0), (3, 3)]


def test_totals_around_hubs_include_neighboring_cells(table):
    points = [(i, i % 7, x, y) for i, x, y in generate_skewed_points(5, 400)]
    totals = radius.totals_around_hubs(
        table("id bigint, v bigint, x double, y double", points),
        "id",
        "v",
        "x",
        "y",
        20,
        2.5,
    )
    expected = []
    for hub_id, value, *hub in sorted(points, key=lambda point: (-point[1], point[0]))[
        :20
    ]:
        nearby_values = [
            v for _, v, *xy in points if brute_force.squared(hub, xy) < 2.5**2
        ]
        expected.append((hub_id, value, len(nearby_values), sum(nearby_values)))
    assert rows(totals) == sorted(expected)
