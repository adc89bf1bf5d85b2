"""Tests for the query plan and fault tolerance properties that jobs need on a large cluster."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, lit, repeat, struct

from placemill.jobs import clustering, regions, tables
from placemill.operators import joins, numbering, ordering, small_tables, topk
from placemill.operators.revisions import apply_revisions
from placemill.plans import catalog
from placemill.sources.tables import read_table
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.helpers import executed_plan, executors_lost, recorded_plans, rows

KEY_COLUMNS = ["country", "code"]


@pytest.fixture
def hot_join(spark):
    """Return a factory for a skewed left join in which one key holds half of the rows."""
    city_exprs = [
        "'AA' AS country",
        "string(if(id % 2 = 0, 0, id % 500)) AS code",
        "md5(string(id))",
    ]
    cities = spark.range(0, 40_000, 1, 16).selectExpr(*city_exprs)
    lookup_df = spark.range(400).selectExpr(
        "'AA' AS country", "string(id) AS code", "'r' AS name"
    )
    return lambda: joins.lookup_left(cities, lookup_df, KEY_COLUMNS, "name")


def test_small_lookup_table_is_broadcast_without_shuffle(hot_join, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = executed_plan(hot_join())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_skewed_key_is_split_above_broadcast_limit(hot_join, configure):
    expected = rows(hot_join())
    configure(
        {
            small_tables.BROADCAST_LIMIT_CONFIG_KEY: 1000,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    joined = hot_join()
    assert rows(joined) == expected
    plan = executed_plan(joined)
    assert "SortMergeJoin" in plan
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"_bucket"}
    assert max(n for _, n in rows(ordering.partition_sizes(joined))) < 5000


def test_measured_size_counts_uncompressed_bytes(spark):
    text = repeat(lit("é"), 1000)
    wide_df = spark.range(10).select(
        text.alias("a"), array(struct(text), lit(None)).alias("b")
    )
    measured = small_tables.checkpoint_and_measure(wide_df)
    assert measured.rows == 10
    assert 40_000 < measured.size_in_bytes < 42_000


def test_broadcast_limit_applies_to_spark_hash_table_size(spark, configure):
    # Use a row count just over a power of two, where the hash table has the most empty slots.
    words = spark.range(2**20 + 1).selectExpr(
        "concat('word', id) AS word", "id AS token"
    )
    measured = small_tables.checkpoint_and_measure(words)
    probe_df = words.select("word").filter("token < 3")
    estimated_bytes = measured.hashed_bytes(["word"])

    configure(
        {
            small_tables.BROADCAST_LIMIT_CONFIG_KEY: estimated_bytes,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined = small_tables.skew_safe_join(probe_df, measured, ["word"])
    assert rows(joined) == [("word0", 0), ("word1", 1), ("word2", 2)]
    node = joined._jdf.queryExecution().executedPlan()
    while node.nodeName() != "BroadcastExchange":
        node = node.children().last()
    # Spark's dataSize metric also includes the unused part of the last memory page.
    page_size = (
        spark._jvm.org.apache.spark.SparkEnv.get().memoryManager().pageSizeBytes()
    )
    assert (
        -0.01 * estimated_bytes
        < node.metrics().apply("dataSize").value() - estimated_bytes
        < page_size
    )

    configure({small_tables.BROADCAST_LIMIT_CONFIG_KEY: estimated_bytes - 1})
    assert "SortMergeJoin" in executed_plan(
        small_tables.skew_safe_join(probe_df, measured, ["word"])
    )


def test_small_change_feed_is_applied_without_shuffling_base_table(
    spark, sample, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    cities, updates = (
        read_table(spark, sample, name) for name in ("cities", "city_updates")
    )
    assert "SortMergeJoin" not in executed_plan(apply_revisions(cities, updates))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("log_histogram_stats", "population", 1),
        ("histogram_base_sweep", "population", 2),
        ("validity_rule_counts", "city population", 1),
        ("column_summary_stats", "city population latitude longitude", 1),
        ("population_rollup", "country region_code population", 2),
        ("quality_counters", "line", 1),
        ("assign_nearest_center", "row_id population", 0),
        ("radius_share_job", "x y", 1),
    ],
)
def test_query_scans_once_with_column_pruning(spark, sample, name, columns, shuffles):
    plan = executed_plan(catalog()[name](spark, sample))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["cluster_profiles", "largest_city_per_region"])
def test_sort_aggregate_for_names_runs_only_on_top_rows(spark, awkward, name):
    with recorded_plans() as plans:
        catalog()[name](spark, awkward).collect()
    *earlier_plans, final_plan = plans
    assert not [plan for plan in earlier_plans if "SortAggregate" in plan]
    assert (
        "LeftSemi" in final_plan.partition("partial_max(")[2].partition("FileScan")[0]
    )


@pytest.mark.parametrize(
    "name", ["compare_center_models", "population_around_top_cities"]
)
def test_cell_joins_are_salted_above_broadcast_limit(spark, awkward, as_if_large, name):
    assert re.search(
        "SortMergeJoin.*_cell.*_salt", executed_plan(catalog()[name](spark, awkward))
    )


@pytest.mark.parametrize(
    "run, copies",
    [
        (lambda spark, *paths: regions.write_region_lookup(spark, "inner", *paths), 1),
        (
            lambda spark, city_path, _, output_path: clustering.cluster_field(
                spark, city_path, output_path, 2, 4
            ).rows,
            1,
        ),
    ],
)
def test_city_file_is_parsed_and_materialized_once(
    spark, city_file, region_file, output, run, copies
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans() as plans:
        run(session, city_file, region_file, output).collect()
    city_scan_plans = [plan for plan in plans if "cities.txt" in plan]
    assert len(city_scan_plans) == 1
    assert (
        len(set(re.findall("/(?:joined|lines|records)-[0-9a-f]{32}", "".join(plans))))
        == copies
    )


def test_city_report_does_not_cache_or_materialize_records(
    spark, city_file, region_file, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans() as plans:
        regions.build_city_report(session, city_file, region_file, output).collect()
    assert sum("cities.txt" in plan for plan in plans) == 2
    assert not re.search("InMemoryTableScan|FileScan parquet", "".join(plans))


def test_filters_are_pushed_down_to_scan(spark, sample):
    plan = executed_plan(catalog()["log_histogram_stats"](spark, sample))
    assert "GreaterThanOrEqual(population,1)" in plan


def test_task_retries_after_partial_failure_do_not_change_results(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})

    def fail_first_attempt(batches):
        yield next(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")
        yield from batches

    ids = spark.range(1, 901, 1, 3).mapInArrow(fail_first_attempt, "id bigint")
    assert small_tables.checkpoint_and_measure(ids).rows == 900
    assert rows(numbering.running_totals(ids, ["id"])) == [
        (i, i) for i in range(1, 901)
    ]
    named_df = ids.withColumn("name", lit("x"))
    assert rows(topk.ranked_top_k(named_df, "id", "name", 2)) == [
        (1, "x", 900),
        (2, "x", 899),
    ]
    shards = tables.write_shards(ids, str(tmp_path / "shards"), 4)
    assert rows(shards.rows.select("id")) == list(zip(range(1, 901)))


@pytest.mark.parametrize(
    "name",
    [
        "city_hierarchy_job",
        "cluster_coordinates",
        "merge_files_in_order",
        "nearest_major_city",
        "population_ranks",
    ],
)
def test_query_recovers_from_lost_shuffles_and_caches_between_steps(
    spark, awkward, name
):
    query = catalog()[name]
    with executors_lost(spark):
        result = query(spark, awkward)
        expected = run_sql(get_reference_sql(query), awkward)
        for _ in range(2):
            assert_same_table(result.toArrow(), expected)
