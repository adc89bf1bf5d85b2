"""Test named queries against hand-computed results on a synthetic eight-city gazetteer."""

from concurrent.futures import ThreadPoolExecutor
from math import nan

import pytest

from placemill.plans import catalog, layout
from tests import gazetteers
from tests.helpers import sort_nulls_first, rows

LINES = [
    gazetteers.HEADER,
    ",,",
    "a,b",
    "a,b,B,1,5,1,2,x",
    "a,,B,1,7,1,N",
    "a,b,B,1,1.5,1,2",
]
TABLES = {
    "cities": [
        (1, "aa", "x", None, "01", 1, 0.0, 10.0),
        (2, "AA", "x", None, "01", 3, 2.0, 10.0),
        (3, "aa", "y", None, "02", 20, 4.0, 10.0),
        (4, "aa", "z", None, "02", 20, nan, 10.0),
        (5, "bb", "x", None, "01", 100, 2.0, 10.0),
        (6, "aa", "", None, "02", 56, None, None),
        (7, None, "w", None, None, -1, 2.0, 10.0),
        (8, "aa", "y", None, "01", None, 2.0, 10.0),
    ],
    "regions": [
        ("AA", "01", "North"),
        ("AA", "01", "North"),
        ("aa", "02", "South"),
        ("AA", "02", "Coast"),
        ("CC", "01", ""),
    ],
    "centers": [("coarse", 40.0), ("coarse", 0.0), ("coarse", 1000.0), ("one", 10.0)],
    "city_lines": [(i, "f" if i < 4 else "g", line) for i, line in enumerate(LINES)],
}

EXPECTED_RESULTS = {
    "hierarchical_clusters": [
        (1, 0, 1),
        (2, 1, 0),
        (3, 2, 0),
        (4, 2, 0),
        (5, 4, 0),
        (6, 3, 0),
        (7, 0, 0),
    ],
    "cluster_k_sweep": [
        (2, [3, 56], 16 + 4 + 2 * 17**2 + 44**2, 3, True),
        (3, [1, 20, 56], 4 + 4 + 44**2, 4, True),
        (4, [-1, 3, 20, 100], 4 + 36**2, 2, True),
        (5, [-1, 3, 20, 56, 100], 4, 2, True),
        (6, [-1, 1, 3, 20, 56, 100], 0, 1, True),
    ],
    "compare_center_models": [
        ("coarse", 3, 2, 4667, 121 / 7, 60),
        ("one", 1, 1, 10667, 183 / 7, 90),
    ],
    "cluster_profiles": [
        (0, 0, 5, -1, 20, 8.6, 88.24, "z"),
        (1, 40, 2, 56, 100, 78, 484, "x"),
    ],
    "region_cluster_mix": [
        ("AA", "01", "North", 0, 2, 1),
        ("AA", "02", "Coast", 0, 2, 2 / 3),
        ("AA", "02", "Coast", 1, 1, 1 / 3),
    ],
    "population_rollup": [
        ("country", "AA", None, 5, 100, 1, 56, 20),
        ("country", "BB", None, 1, 100, 100, 100, 100),
        ("region", "AA", "01", 2, 4, 1, 3, 2),
        ("region", "AA", "02", 3, 96, 20, 56, 32),
        ("region", "BB", "01", 1, 100, 100, 100, 100),
        ("world", None, None, 6, 200, 1, 100, 33),
    ],
    "column_summary_stats": [
        ("latitude", 6, 0, 4, 12, 2, 8 / 6),
        ("longitude", 7, 10, 10, 70, 10, 0),
        ("population", 5, 1, 100, 144, 28.8, 1332.56),
    ],
    "region_key_audit": [
        ("", "", 1, 0, 0, "unlisted"),
        ("AA", "01", 3, 2, 1, "repeated"),
        ("AA", "02", 3, 2, 2, "conflict"),
        ("BB", "01", 1, 0, 0, "unlisted"),
        ("CC", "01", 0, 1, 0, "unused"),
    ],
    "country_quality_report": [
        ("", 1, 1, 0, 0, 1, 0),
        ("AA", 6, 5, 5, 100, 4, 6),
        ("BB", 1, 1, 1, 100, 1, 0),
    ],
    "file_quality_report": [("f", 4, 1, 2, 1, 1, 1, 5), ("g", 2, 0, 0, 2, 1, 1, 7)],
    "validate_city_lines": [
        (0, "f", 7, "header"),
        (1, "f", 0, "empty"),
        (2, "f", 2, "short"),
        (3, "f", 8, "long"),
        (4, "g", 7, "bad_coordinate"),
        (5, "g", 7, "bad_population"),
    ],
    "top_regions": [(1, "AA", "02", "Coast", 3, 96), (2, "AA", "01", "North", 2, 4)],
    "largest_city_per_region": [
        ("AA", "01", "North", "x", 3, 0.75),
        ("AA", "02", "Coast", "z", 20, 0.5),
    ],
    "region_population_stats": [
        ("AA", "01", "North", 2, 1, 3, 4, 2, 1),
        ("AA", "02", "Coast", 2, 20, 20, 40, 20, 0),
        ("CC", "01", None, 0, None, None, None, None, None),
    ],
    "repeated_city_names": [("x", 3, 2, 2, 100), ("y", 2, 2, 1, 20)],
    "country_size_distribution": [
        ("AA", 0, 2, 4, 0.4, 1),
        ("AA", 1, 3, 96, 0.6, 0.96),
        ("BB", 2, 1, 100, 1, 1),
    ],
    "histogram_base_sweep": [
        ("1.2", 1, 1, 1, 1, 1),
        ("1.2", 3, 1, 3, 3, 3),
        ("1.2", 22, 2, 20, 20, 20),
        ("1.2", 66, 1, 56, 56, 56),
        ("1.2", 114, 1, 100, 100, 100),
        ("10", 10, 2, 2, 3, 1),
        ("10", 100, 3, 32, 56, 20),
        ("10", 1000, 1, 100, 100, 100),
        ("2", 2, 1, 1, 1, 1),
        ("2", 4, 1, 3, 3, 3),
        ("2", 32, 2, 20, 20, 20),
        ("2", 64, 1, 56, 56, 56),
        ("2", 128, 1, 100, 100, 100),
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run the queries concurrently, since a single query leaves most cores idle."""
    data_dir = gazetteers.write(tmp_path_factory.mktemp("worked"), TABLES)
    queries = catalog()

    def run_query(name):
        return rows(queries[name](spark, data_dir))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(outcomes, name):
    assert outcomes[name].result() == [
        tuple(map(pytest.approx, row)) for row in EXPECTED_RESULTS[name]
    ]


@pytest.mark.parametrize("query", [layout.sort_rows, layout.sort_within_groups])
def test_sort_queries_return_ordered_rows(spark, awkward, as_if_large, query):
    actual_rows = list(map(tuple, query(spark, awkward).collect()))
    assert len(actual_rows) > 500 and actual_rows == sort_nulls_first(actual_rows)


def test_rebalance_distributes_rows_evenly_across_partitions(spark, awkward):
    partition_sizes = rows(layout.rebalance(spark, awkward))
    sizes_after = [n for stage, _, n in partition_sizes if stage == "after"]
    assert [n for stage, _, n in partition_sizes if stage == "before"] == [200] * 3
    assert len(sizes_after) == spark.sparkContext.defaultParallelism
    assert sum(sizes_after) == 600 and max(sizes_after) - min(sizes_after) <= 3
