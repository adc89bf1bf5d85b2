"""Tests that each query with a reference SQL statement returns exactly the same result as it."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from placemill.operators.clustering.steps import TooFewValuesError
from placemill.plans import catalog
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.gazetteers import LARGE_INPUT_SETTINGS
from tests.helpers import recorded_plans

QUERIES = catalog()

# Maps each gazetteer dataset fixture to the Spark session settings used with it.
SCENARIOS = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    "awkward": LARGE_INPUT_SETTINGS,
    "empty": {},
}
if not os.environ.get("TEST_DATA_DIR"):
    del SCENARIOS["sample"]

UNSCALABLE_NODES = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"

QUERIES_REQUIRING_FIVE_VALUES = {
    "cluster_column_sum_job",
    "cluster_coordinates",
    "cluster_population_job",
    "fit_clusters",
    "fit_population_clusters",
    "fit_sum_clusters",
    "label_clusters",
    "label_sum_clusters",
    "seed_centers",
}


@pytest.fixture(scope="module")
def plans():
    """Record the execution plan of every step that the queries run."""
    with recorded_plans() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def outcomes(request, spark, plans):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    sessions = {scenario: spark.newSession() for scenario in SCENARIOS}
    for scenario, settings in SCENARIOS.items():
        for key, value in settings.items():
            sessions[scenario].conf.set(key, value)

    def run_query(scenario, name, data_dir):
        return QUERIES[name](sessions[scenario], data_dir).toArrow()

    module_items = [
        item for item in request.session.items if item.parent is request.node
    ]
    selected_params = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]
    cases = sorted({(params["scenario"], params["name"]) for params in selected_params})
    with ThreadPoolExecutor(6) as pool:
        return {
            case: pool.submit(run_query, *case, request.getfixturevalue(case[0]))
            for case in cases
        }


@pytest.mark.parametrize("scenario", SCENARIOS)
@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(request, outcomes, scenario, name):
    future = outcomes[scenario, name]
    if scenario == "empty" and name in QUERIES_REQUIRING_FIVE_VALUES:
        assert isinstance(future.exception(), TooFewValuesError)
    else:
        expected = run_sql(
            get_reference_sql(QUERIES[name]), request.getfixturevalue(scenario)
        )
        assert_same_table(future.result(), expected)


@pytest.mark.parametrize("scenario", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(QUERIES[name])]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    outcomes, scenario, name
):
    assert outcomes[scenario, name].result().num_rows == 0


@pytest.mark.parametrize("scenario", ["awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_columns_match_documentation(outcomes, scenario, name):
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    (documented_columns,) = re.findall(
        rf"^\| `{name}` \|.*\| (.*) \|$", query_docs, re.MULTILINE
    )
    assert outcomes[scenario, name].result().column_names == documented_columns.split(
        ", "
    )


def test_no_plan_uses_cross_join_or_row_wise_python_udf(outcomes, plans):
    assert len(plans) >= len(outcomes)
    assert not [plan for plan in plans if re.search(UNSCALABLE_NODES, plan)]
