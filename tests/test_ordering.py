"""Tests for sorting, numbering and ranking with a hot key on at least a third of the rows."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from placemill.operators import numbering, ordering, topk
from placemill.sources.sinks import sort_for_files
from tests.helpers import executed_plan, sort_nulls_first, get_physical_plan, rows

RECORD_SCHEMA = "g string, id bigint, v bigint"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    return [
        (rng.choice(groups), i, int(rng.lognormvariate(4, 2)) + 1) for i in range(2000)
    ]


def values_by_group(records):
    return {
        g: [v for _, _, v in group]
        for g, group in groupby(sort_nulls_first(records), lambda row: row[0])
    }


def test_sort_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 8000, 1, 16).selectExpr("if(id % 10 = 0, id, 4000) AS v")
    sorted_df = ordering.sort_rows(skewed_df, ["v"], 4).withColumn(
        "piece", spark_partition_id()
    )
    values, partition_ids = zip(*sorted_df.collect())
    assert list(values) == sorted(values)
    assert max(Counter(partition_ids).values()) < 3000


def test_running_totals_continue_across_batches_and_partitions(
    table, records, configure, as_if_large
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    configure({"spark.sql.files.maxRecordsPerFile": 300})
    totals = numbering.running_totals(
        table(RECORD_SCHEMA, records), ["id"], by=["g"], sums=["v"]
    )
    expected = [
        (g, position, running_total)
        for g, values in values_by_group(records).items()
        for position, running_total in enumerate(accumulate(values), start=1)
    ]
    assert rows(totals.select("g", "position", "running_v")) == expected


def test_cumulative_sums_continue_across_blocks_of_any_size(
    table, records, as_if_large
):
    rng = random.Random(1)
    keys = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(8, 64) for _ in range(40)
    }
    records = [(g, key, v) for (g, _, v), key in zip(records, keys)]
    sums = numbering.cumulative_sums(
        table(RECORD_SCHEMA, records * 2), "id", {"v": col("v")}, ["g"]
    )
    expected = [
        (g, 2 * running_total, 2 * value, 2 * sum(values))
        for g, values in values_by_group(records).items()
        for value, running_total in zip(values, accumulate(values))
    ]
    assert rows(sums.select("g", "running_v", "v", "total_v")) == expected


def test_row_numbers_are_correct_when_files_are_capped_and_split(spark, configure):
    configure(
        {
            "spark.sql.files.maxRecordsPerFile": 700,
            "spark.sql.files.maxPartitionBytes": 2000,
        }
    )
    numbered = numbering.running_totals(spark.range(5000), [desc("id")])
    assert rows(numbered) == [(i, 5000 - i) for i in range(5000)]


@pytest.mark.parametrize("k", [-1, 0, 1, 3, 50])
@pytest.mark.parametrize("copies", [1, 1000])
def test_top_k_deduplicates_and_breaks_ties_by_name_descending(table, k, copies):
    ranked = [("b", 9), ("a", 9), ("𐐨", 5), ("￿", 5), ("a", 5), (" ", 5), ("z", 1)]
    invalid = [("", 99), (None, 99), ("x", 0), ("x", None)]
    cities = table(
        "city string, v bigint", ranked[::-1] + invalid + ranked[:1] * copies
    )
    expected = [(rank, *pair) for rank, pair in enumerate(ranked, start=1) if rank <= k]
    assert rows(topk.ranked_top_k(cities, "v", "city", k)) == expected


@pytest.mark.parametrize("k", [0, 1, 30])
def test_grouped_top_k_handles_many_duplicates(table, records, k):
    pairs = [(g, f"city {i % 50}", v) for g, i, v in records] + [
        ("hot", "copy", 10**9)
    ] * 1000
    top_k = topk.ranked_top_k(
        table("g string, city string, v bigint", pairs), "v", "city", k, ["g"]
    )
    expected = []
    for g in values_by_group(records):
        largest = sorted(
            {(v, city) for group, city, v in pairs if group == g}, reverse=True
        )[:k]
        expected += [
            (g, rank, city, v) for rank, (v, city) in enumerate(largest, start=1)
        ]
    assert rows(top_k) == expected


def test_large_top_k_avoids_single_partition(table, records, monkeypatch):
    cities = table(
        "city string, v bigint", [(f"city {i % 50}", v) for _, i, v in records]
    )
    expected = rows(topk.ranked_top_k(cities, "v", "city", 300))
    monkeypatch.setattr(topk, "MAX_HEAP_ROWS", 100)
    ranked = topk.ranked_top_k(cities, "v", "city", 300)
    assert rows(ranked) == expected
    assert "SinglePartition" not in executed_plan(ranked)


def test_partition_count_is_capped_only_when_sorting_for_files(spark, configure):
    configure({"spark.sql.shuffle.partitions": 200_000})
    assert ", 200000)" in get_physical_plan(ordering.sort_rows(spark.range(9), ["id"]))
    assert ", 100000)" in get_physical_plan(sort_for_files(spark.range(9), ["id"]))


def test_grouped_top_k_filters_and_aggregates_before_shuffle(spark):
    cities = spark.range(1000).selectExpr(
        "id % 3 AS g", "string(id) AS city", "id AS v"
    )
    plan = executed_plan(topk.ranked_top_k(cities, "v", "city", 2, by=["g"]))
    first_stage = plan.rpartition("Exchange hashpartitioning")[2]
    assert "LeftSemi" in first_stage and "HashAggregate" in first_stage


def test_rebalance_defaults_to_one_partition_per_executor(spark):
    sizes = ordering.partition_sizes(ordering.rebalance(spark.range(0, 90, 1, 5)))
    assert rows(sizes) == [(0, 90)]
    sizes = ordering.partition_sizes(ordering.rebalance(spark.range(0, 90, 1, 1), 3))
    assert rows(sizes) == [(0, 30), (1, 30), (2, 30)]
