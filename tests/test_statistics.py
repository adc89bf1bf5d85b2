"""Tests for the exact statistics operators, checked against NumPy."""

import random
from itertools import groupby

import numpy as np
import pytest

from placemill.operators import statistics
from tests.helpers import sort_nulls_first, rows

RECORD_SCHEMA = "g string, v bigint"


@pytest.fixture(scope="module")
def records():
    """Return grouped records that include a hot key, a null key and a low-variance group."""
    rng = random.Random(0)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    lognormal_records = [
        (rng.choice(groups), int(rng.lognormvariate(4, 3)) + 1) for _ in range(2000)
    ]
    return lognormal_records + [
        ("dense", 10**7 + rng.randrange(20_000)) for _ in range(900)
    ]


def values_by_group(records):
    return {
        g: [v for _, v in group_rows]
        for g, group_rows in groupby(sort_nulls_first(records), lambda row: row[0])
    }


def test_exact_percentiles_use_nearest_rank(table, records, as_if_large):
    records = records + [
        ("signs", v) for v in (-(2**63), -5, -5, 0, 2**63 - 2, 2**63 - 1)
    ]
    percents = [1, 7, 50, 75, 99, 100]
    expected = [
        (g, len(v), *[v[-(-percent * len(v) // 100) - 1] for percent in percents])
        for g, v in values_by_group(records).items()
    ]
    df_with_nulls = table(RECORD_SCHEMA, records + [("hot", None), ("no values", None)])
    assert (
        rows(statistics.exact_percentiles(df_with_nulls, "v", ["g"], percents))
        == expected
    )


def test_rank_size_fit_matches_regression_over_all_rows(table, records, as_if_large):
    degenerate_records = [
        ("pair", 1),
        ("pair", 2),
        ("flat", 5),
        ("flat", 5),
        ("flat", 5),
    ]
    fits = rows(
        statistics.fit_rank_size(
            table(RECORD_SCHEMA, records + degenerate_records), "v", ["g"]
        )
    )
    for actual, (g, values) in zip(fits, values_by_group(records).items(), strict=True):
        x = np.log(np.arange(len(values)) + 1)
        y = np.log(values[::-1])
        expected = (*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2)
        assert actual[:2] == (g, len(values))
        assert actual[2:] == pytest.approx(expected, rel=1e-10)


def test_value_column_may_share_name_with_output_column(table):
    counts = table("g string, n bigint", [("a", 6), ("a", 3), ("a", 2)])
    assert rows(statistics.exact_percentiles(counts, "n", ["g"], [50])) == [("a", 3, 3)]
    assert statistics.fit_rank_size(counts, "n", ["g"]).first().slope == pytest.approx(
        -1
    )


def test_constant_groups_have_no_outliers_despite_variance_rounding(spark):
    repeated_df = spark.range(0, 2 * 49 * 300, 1, 2).selectExpr(
        "id % 300 + 2 AS g", "g AS v"
    )
    one_per_group_df = spark.range(2, 302, 1, 1).selectExpr("id AS g", "id AS v")
    assert (
        statistics.find_log_outliers(
            repeated_df.union(one_per_group_df), "v", ["g"]
        ).count()
        == 0
    )


def test_outlier_is_included_in_group_mean_and_stddev(table):
    outliers = statistics.find_log_outliers(
        table(RECORD_SCHEMA, [(None, 10)] * 16 + [(None, 1000)]), "v", ["g"]
    )
    assert rows(outliers) == [(None, 1000, pytest.approx(4))]
