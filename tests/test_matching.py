"""Finding the names that are one edit apart. The names are made up for the tests."""

import random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, levenshtein, struct

from placemill.operators.matching import link_places
from placemill.operators.small_tables import BROADCAST_LIMIT_CONFIG_KEY
from tests.helpers import counted_shuffles, rows


def placed(table, id_col, places):
    return table(
        f"{id_col} long, g string, city string, latitude double, longitude double",
        places,
    )


def make_named_places(table, id_col, names):
    return placed(
        table, id_col, [(i, "", name, None, None) for i, name in enumerate(names)]
    )


def max_output_rows(plan):
    """Return the largest output row count of any node in a plan that ran with AQE disabled."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = [max_output_rows(children.apply(i)) for i in range(children.size())]
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


def test_long_names_are_not_shuffled_once_per_character(spark, table):
    rng = random.Random(1)
    names = ["".join(rng.choices(ascii_lowercase, k=500)) for _ in range(100)]
    queries = [name[: 5 * i] + "-" + name[5 * i :] for i, name in enumerate(names)]
    with counted_shuffles(spark) as shuffle_metrics:
        links = link_places(
            make_named_places(table, "id", queries),
            make_named_places(table, "row_id", names),
            "id",
            ["g"],
        )
        assert rows(links) == [(i, i, 1, None) for i in range(100)]
    assert 0 < shuffle_metrics["rows"] < 20 * len(names + queries)


def test_splitting_oversized_blocks_preserves_all_candidates(table):
    rng = random.Random(1)

    def generate_names(count):
        prefixes = rng.choices(["", "SAN "], k=count)
        return [
            prefix + "".join(rng.choices("AB𠀀", k=rng.randint(1, 8)))
            for prefix in prefixes
        ]

    records = make_named_places(table, "id", generate_names(600))
    places = make_named_places(table, "row_id", generate_names(300))
    pairs = records.select("id", col("city").alias("asked")).crossJoin(places)
    pairs = pairs.withColumn("edits", levenshtein("asked", "city")).filter("edits <= 1")
    best_matches = pairs.groupBy("id").agg(
        F.min(struct("edits", "row_id")).alias("best")
    )
    expected = rows(best_matches.select("id", "best.row_id", "best.edits"))
    assert sum(edits for *_, edits in expected) > 100
    links = link_places(records, places, "id", ["g"], gap_names=2)
    assert rows(links.drop("distance")) == expected


def test_same_name_places_do_not_cause_join_fan_out(table, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    places = placed(table, "row_id", [(i, "", "x", i / 4, 0.0) for i in range(200)])
    records = placed(table, "id", [(i, "", "x", i / 4, 1.0) for i in range(200)])
    links = link_places(records, places, "id", ["g"])
    assert rows(links) == [(i, i, 0, 1.0) for i in range(200)]
    assert 0 < max_output_rows(links._jdf.queryExecution().executedPlan()) <= 2 * 200


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_same_name_matching_handles_ties_nulls_and_duplicate_ids(
    table, configure, limit
):
    configure({BROADCAST_LIMIT_CONFIG_KEY: limit})
    candidates = [
        (7, "ab", 1.0),
        (5, "ab", -1.0),
        (5, "ab", -1.0),
        (2, "ab", None),
        (4, "ac", 9.0),
    ]
    candidates += [(None, "far", 1.0), (3, "far", -1.0), (1, None, 0.0)]
    queries = [
        (1, "ab", 0.0),
        (2, "ab", None),
        (3, "ax", 5.0),
        (4, "ab", 9.0),
        (4, "ab", 2.0),
    ]
    queries += [(5, None, 0.0), (6, "far", 0.0), (None, "ac", 7.0)]
    records, places = (
        placed(
            table, id_col, [(row_id, None, name, x, 0.0) for row_id, name, x in data]
        )
        for id_col, data in (("id", queries), ("row_id", candidates))
    )
    assert rows(link_places(records, places, "id", ["g"])) == [
        (None, 4, 0, 2.0),
        (1, 5, 0, 1.0),
        (2, 2, 0, None),
        (3, 4, 1, 4.0),
        (4, 7, 0, 1.0),
        (6, None, 0, 1.0),
    ]
