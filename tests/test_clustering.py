"""Tests that clustering on aggregated cells exactly matches row-by-row brute force."""

import math
import random
from bisect import bisect
from collections import defaultdict
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.operators.clustering import assignment, cells, fit, points, steps
from placemill.operators.clustering.grouped import fit_per_group
from placemill.operators.clustering.iteration import Cells, decision_boundary
from placemill.operators.clustering.journal import (
    FitJournal,
    load_centers,
    save_centers,
)
from placemill.operators.clustering.optimal import fit_near_optimal_clusters
from placemill.operators.clustering.points import fit_point_clusters
from tests import brute_force
from tests.helpers import executed_plan, sort_nulls_first, rows

# Multiples of 0.25 sum exactly in floating point, so ties do not depend on summation order.
DISTRIBUTIONS = {
    "heavy tail": lambda rng: float(int(rng.lognormvariate(7, 2.5))),
    "both signs": lambda rng: rng.randrange(-4000, 4000) / 4,
    "within one first cell": lambda rng: 1e9 + rng.randrange(5000),
    "a third are copies": lambda rng: rng.choice(
        [500.0, rng.randrange(8000) / 4, 1e6 * rng.random() // 1]
    ),
}


def draw(distribution, size=1500):
    rng = random.Random(distribution)
    return [DISTRIBUTIONS[distribution](rng) for _ in range(size)]


@pytest.fixture
def numbered(table):
    """Return a factory for DataFrames with each value in ``v`` and its index in ``id``."""
    return lambda values: table("id bigint, v double", enumerate(values))


@given(st.lists(st.floats(-1e300, 1e300), min_size=2, max_size=2, unique=True))
def test_decision_boundary_is_largest_double_assigned_to_lower_center(centers):
    lower, upper = sorted(centers)
    boundary = decision_boundary(lower, upper)
    assert brute_force.nearest(boundary, centers) == lower
    assert brute_force.nearest(math.nextafter(boundary, math.inf), centers) == upper


@given(
    st.lists(st.integers(-60, 60), min_size=1, max_size=50),
    st.integers(1, 5),
    st.integers(1, 9),
)
def test_histogram_fit_matches_brute_force_for_exact_steps(values, k, width):
    groups = defaultdict(list)
    for order, value in enumerate(values):
        groups[value // width].append((order, float(value)))
    summaries = [
        {"low": min(v), "high": max(v), "weight": len(v), "total": sum(v)}
        | {"first_order": orders[0], "first_value": v[0]}
        for orders, v in (zip(*group) for group in groups.values())
    ]
    histogram = Cells.from_table(pa.Table.from_pylist(summaries))
    result = histogram.fit(histogram.seeds(k), 0.0, 100)
    history = [step.centers for step in result.steps]
    expected = brute_force.fit(values, brute_force.seeds(values, k))
    assert history[: result.exact_steps] == expected[: result.exact_steps]
    if not histogram.doubtful.any():
        assert (history, result.sizes) == (
            expected,
            brute_force.sizes(values, expected[-1]),
        )


def test_fits_and_labels_small_example(numbered):
    df = numbered([1, 2, 3, 10, 11, 12, None, math.nan, math.inf])
    model = fit.fit_model(df, "v", 2, "id")
    assert [step.centers for step in model.steps] == [[1, 10], [2, 11], [2, 11]]
    assert model.converged
    labels = rows(
        assignment.label_clusters(df, "v", model.centers).select("id", "cluster")
    )
    assert labels == list(enumerate([0, 0, 0, 1, 1, 1]))


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
def test_every_iteration_matches_brute_force(numbered, distribution):
    values = draw(distribution)
    model = fit.fit_model(numbered(values), "v", 5, "id")
    expected = brute_force.fit(values, brute_force.seeds(values, 5))
    assert [step.centers for step in model.steps] == expected
    assert model.sizes == brute_force.sizes(values, expected[-1])


def test_rebuilding_histograms_mid_fit_does_not_change_result(numbered, monkeypatch):
    monkeypatch.setattr(fit, "MOVES_PER_HISTOGRAM", 120)
    values = draw("heavy tail")
    model = fit.fit_model(numbered(values), "v", 40, "id", max_iter=8)
    expected = brute_force.fit(values, brute_force.seeds(values, 40), max_iter=8)
    assert [step.centers for step in model.steps] == expected
    assert (len(model.steps), model.sizes) == (
        8,
        brute_force.sizes(values, expected[-1]),
    )


def test_fit_uses_far_fewer_cells_than_rows(spark):
    values = cells.prepare_observations(
        spark.range(3_000_000).selectExpr("id", "id / 4 AS v"), "v", "id"
    )
    cell_counts = []

    def solve(histogram):
        cell_counts.append(len(histogram))
        return histogram.fit([0.0, 1.0], 0.0, 100)

    assert sum(cells.solve_with_refinement(values, solve).sizes) == 3_000_000
    assert len(cell_counts) <= 5
    assert max(cell_counts) < 150_000


def test_fit_stops_at_max_iter_or_tolerance(numbered):
    values = draw("both signs")
    seeds = brute_force.seeds(values, 3)
    capped_model = fit.fit_model(numbered(values), "v", 3, "id", max_iter=2)
    assert (capped_model.centers, capped_model.converged) == (
        brute_force.fit(values, seeds)[1],
        False,
    )
    tol_model = fit.fit_model(numbered(values), "v", 3, "id", tol=20.0)
    assert [step.centers for step in tol_model.steps] == brute_force.fit(
        values, seeds, tol=20.0
    )


def test_too_few_distinct_values_raises(numbered):
    with pytest.raises(steps.TooFewValuesError):
        fit.fit_model(numbered([0.0, -0.0, 0.0, None]), "v", 2, "id")


def test_seeding_finds_distinct_values_after_many_duplicates(numbered):
    seeds = steps.seed_centers(numbered([7] * 500 + [None, 3, 7, 9, 1]), "v", 3, "id")
    assert rows(seeds) == [(0, 3, 501), (1, 7, 0), (2, 9, 503)]


def test_sum_clusters_keep_rows_with_null_sum(table):
    df = table(
        "id int, a int, b int", [(0, 0, 10), (1, 10, 0), (2, 50, 50), (3, None, 1)]
    )
    centers = [
        row.center for row in fit.fit_sum_clusters(df, ["a", "b"], 2, "id").collect()
    ]
    assert centers == [10, 100]
    labelled_df = fit.label_sum_clusters(df, ["a", "b"], centers)
    assert rows(labelled_df.select("id", "cluster")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, None),
    ]


@pytest.mark.parametrize("inline_limit", [1000, 2])
def test_assignment_breaks_ties_toward_lower_center(table, numbered, inline_limit):
    centers = [-1e25, -3.0, 0.0, 10.0, 11.0, 5000.0, 1e22]
    values = [5.0, 10.5, -1.5, 2505.5, -1e26, 1e23, *draw("both signs", 200)]
    centers_df = table("center double", zip([*centers, 10.0, math.nan, math.inf]))
    df = numbered([*values, None])
    labelled_df = assignment.assign_nearest(df, "v", centers_df, "left", inline_limit)
    nearest = [brute_force.nearest(value, centers) for value in values]
    expected = [(centers.index(center), center) for center in nearest] + [(None, None)]
    assert [row[2:] for row in rows(labelled_df)] == expected


def test_labelling_does_not_shuffle(spark):
    labelled_df = assignment.with_cluster(
        spark.range(100), "id", [float(i) for i in range(3000)]
    )
    assert "Exchange" not in executed_plan(labelled_df)


@pytest.mark.parametrize("exact_cells_limit", [10_000, 20])
def test_groups_are_fitted_independently(table, as_if_large, exact_cells_limit):
    groups = {name: draw(name, 400) for name in DISTRIBUTIONS} | {
        None: [4.0, 4.0],
        "": [1.0, 2.0],
    }
    records = [
        (name, i, v) for name, values in groups.items() for i, v in enumerate(values)
    ]
    fitted_df = fit_per_group(
        table("g string, id bigint, v double", records),
        "v",
        ["g"],
        3,
        "id",
        100,
        exact_cells_limit,
    )
    expected = []
    for name, values in groups.items():
        history = brute_force.fit(values, brute_force.seeds(values, 3))
        clusters = zip(history[-1], brute_force.sizes(values, history[-1]))
        expected += [
            (name, i, *cluster, len(history)) for i, cluster in enumerate(clusters)
        ]
    assert rows(fitted_df) == sort_nulls_first(expected)


@pytest.mark.parametrize("max_iter", [100, 1])
def test_3d_point_clusters_match_brute_force(table, max_iter):
    rng = random.Random(3)
    points = [tuple(float(rng.randrange(6)) for _ in "xyz") for _ in range(120)]
    records = [
        (i, *point) for i, point in enumerate([(None, 1, 1), (math.nan, 1, 1), *points])
    ]
    model = fit_point_clusters(
        table("id int, x double, y double, z double", records),
        list("xyz"),
        3,
        "id",
        max_iter,
    )
    history = brute_force.fit(points, brute_force.seeds(points, 3), max_iter=max_iter)
    clusters = enumerate(zip(history[-1], brute_force.sizes(points, history[-1])))
    assert rows(model) == [(i, *center, n, len(history)) for i, (center, n) in clusters]


def test_resume_fit_skips_saved_iterations_and_ignores_partial_write(
    spark, table, numbered, tmp_path
):
    values = draw("heavy tail")
    seeds = [-1e9, 10.0, 20.0, 30.0]
    centers_df = table("center double", zip(seeds))
    journal = FitJournal(spark, str(tmp_path))
    assert (
        len(fit.resume_fit(numbered(values), "v", centers_df, journal, max_iter=2)) == 2
    )
    # Simulate the partial file left by an interrupted write.
    (tmp_path / ".iteration-00003.json.0.draft").write_text('{"sizes": [1, ')
    resumed_steps = fit.resume_fit(numbered(values), "v", centers_df, journal)
    assert [step.centers for step in resumed_steps] == brute_force.fit(values, seeds)
    assert journal.steps() == resumed_steps
    assert fit.resume_fit(numbered([]), "v", centers_df, journal) == resumed_steps


@pytest.mark.parametrize(
    "column, center, tol", [("id", 1.0, 0), ("v", 2.0, 0), ("v", 1.0, 0.5)]
)
def test_resume_fit_rejects_mismatched_journal(
    spark, table, numbered, output, column, center, tol
):
    df = numbered([1, 5, 9])
    journal = FitJournal(spark, output)
    fit.resume_fit(df, "v", table("center double", [(1.0,)]), journal)
    with pytest.raises(ValueError, match="another"):
        fit.resume_fit(df, column, table("center double", [(center,)]), journal, tol)


def test_fit_with_70_000_centers_matches_brute_force(spark, output):
    values_df = spark.range(150_000).selectExpr("pmod(xxhash64(id), 1000000) / 4 AS v")
    centers_df = spark.range(70_000).selectExpr("double(3 * id) AS center")
    values, centers = (df.toArrow()[0].to_pylist() for df in (values_df, centers_df))
    history = []
    for _ in range(2):
        members = defaultdict(list)
        for value in values:
            idx = bisect(centers, value)
            members[
                brute_force.nearest(value, centers[max(idx - 1, 0) : idx + 1])
            ].append(value)
        groups = [members.get(center, [center]) for center in centers]
        history.append(
            centers := [brute_force.nearest(fmean(group), group) for group in groups]
        )
    fit_steps = fit.resume_fit(
        values_df, "v", centers_df, FitJournal(spark, output), max_iter=2
    )
    assert [step.centers for step in fit_steps] == history


def test_join_based_fit_matches_histogram_fit(numbered, monkeypatch):
    df = numbered(draw("a third are copies"))
    histogram_model = fit.fit_model(df, "v", 4, "id", max_iter=2)
    monkeypatch.setattr(fit, "MAX_INLINE_CENTERS", 3)
    assert fit.fit_model(df, "v", 4, "id", max_iter=2) == histogram_model


def test_point_fit_iterations_scan_only_selected_cells(spark, monkeypatch):
    scanned_fractions = []
    original_aggregate = points._Grid._aggregate

    def spy_aggregate(grid, selected, *args):
        scanned_fractions.append(
            grid.totals[selected, 0].sum() / grid.totals[:, 0].sum()
        )
        return original_aggregate(grid, selected, *args)

    monkeypatch.setattr(points._Grid, "_aggregate", spy_aggregate)
    df = spark.range(90_000).selectExpr(
        "id", "id * 7 % 300 AS x", "id * 113 % 90000 div 300 y"
    )
    model = points.fit_point_clusters(df, ["x", "y"], 3, "id", max_iter=3)
    assert sum(row.n for row in model.collect()) == 90_000
    assert len(scanned_fractions) == 7 and max(scanned_fractions) < 0.02


def test_save_and_load_centers_round_trip(spark, tmp_path):
    centers = [-1 / 3, 1e-7, 2.5e21]
    path = str(tmp_path / "centers.txt")
    save_centers(spark, path, centers)
    assert rows(load_centers(spark, path)) == list(zip(centers))


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
def test_near_optimal_centers_are_within_error_bound(numbered, distribution):
    values = draw(distribution, 30)
    _, centers, counts, errors = zip(
        *rows(fit_near_optimal_clusters(numbered(values), "v", 4))
    )
    error = sum((value - brute_force.nearest(value, centers)) ** 2 for value in values)
    assert list(counts) == brute_force.sizes(values, centers)
    assert sum(errors) == pytest.approx(error)
    assert error <= 1.07 * brute_force.min_squared_error(values, 4)


def test_near_optimal_centers_equal_distinct_values_when_fewer_than_k(numbered):
    model = fit_near_optimal_clusters(numbered([1e9, 1e9 + 1, 1e9, None, -3]), "v", 5)
    assert rows(model) == [(0, -3, 1, 0), (1, 1e9, 2, 0), (2, 1e9 + 1, 1, 0)]
