"""Jobs that export, partition and upsert the typed city table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, desc_nulls_last

from placemill.functions.columns import is_first_row_in_partition
from placemill.operators.cleaning import tagged_union
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.ordering import assign_shards_round_robin
from placemill.operators.quality import quality_counters
from placemill.operators.records import CITY_LAYOUT, format_records
from placemill.operators.revisions import apply_revisions, diff_tables
from placemill.sources.sinks import publish_sorted, sort_for_files, write_lines
from placemill.sources.tables import SCHEMAS, open_table
from placemill.sources.text import scan_delimited
from placemill.storage.files import read_parquet, require_absent
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardedTable:
    """The written rows with their ``shard``, and the partition counts before and after sharding."""

    rows: DataFrame
    pieces_before: int
    pieces_after: int


def export_cities(
    cities: DataFrame, output_path: str, replace: bool = False
) -> DataFrame:
    """Write the table as city files with headers, and return each ``line`` with any extra columns.

    Fails if the output exists, unless ``replace`` is set to publish the files as a new version.
    """
    if replace:
        with PublishedFolder(
            cities.sparkSession, output_path
        ).replacement() as staging_path:
            return export_cities(cities, staging_path)
    require_absent(cities.sparkSession, output_path)
    extra_columns = [name for name in cities.columns if name not in CITY_LAYOUT.names]
    lines = format_records(cities, keep=extra_columns)
    write_lines(lines, output_path, header=CITY_LAYOUT.sep.join(CITY_LAYOUT.titles))
    return lines


def publish_cities(
    cities: DataFrame,
    output_path: str,
    num_files: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Publish the table as a new version, sorted by name and location, and read it back."""
    sort_columns = ["city", "latitude", "longitude", "row_id"]
    return publish_sorted(cities, output_path, sort_columns, num_files, keep_versions)


def write_clustered_by_region(cities: DataFrame, output_path: str) -> DataFrame:
    """Write rows clustered by region, in descending population order, with country upper-cased."""
    require_absent(cities.sparkSession, output_path)
    normalized_df = normalize_keys(cities, REGION_KEY, fold=["country"])
    sort_columns = [desc_nulls_last("population"), "row_id"]
    sort_for_files(normalized_df, [*REGION_KEY, *sort_columns]).write.parquet(
        output_path
    )
    return _read_back(normalized_df, output_path)


def write_shards(df: DataFrame, output_path: str, shards: int) -> ShardedTable:
    """Distribute rows evenly across the partitions ``shard=0`` and up, regardless of key skew.

    Every task writes to every shard, so a low shard count does not limit write parallelism.
    """
    require_absent(df.sparkSession, output_path)
    observation = Observation()
    flagged_df = df.withColumn("_first", is_first_row_in_partition())
    observed_df = flagged_df.observe(observation, count_if("_first").alias("n")).drop(
        "_first"
    )
    sharded_df = assign_shards_round_robin(observed_df, shards)
    sharded_df.write.partitionBy("shard").parquet(output_path)
    num_input_partitions = observation.get["n"]
    log.info(
        "spread %d pieces over %d shards in %s",
        num_input_partitions,
        shards,
        output_path,
    )
    return ShardedTable(
        _read_back(sharded_df, output_path), num_input_partitions, shards
    )


def upsert_cities(cities: DataFrame, updates: DataFrame, output_path: str) -> DataFrame:
    """Apply a change feed to the table, publish the result and read it back.

    The inputs are not modified, so ``cities`` may be the current version of ``output_path``.
    """
    merged_df = apply_revisions(cities, updates)
    target = PublishedFolder(cities.sparkSession, output_path)
    target.replace(merged_df)
    return target.read(merged_df.schema)


def refresh_and_report(
    cities: DataFrame, updates: DataFrame, table_path: str, export_path: str
) -> DataFrame:
    """Publish the cities to ``table_path``, upsert them, and export each version to ``export_path``.

    Returns the export's quality counters per ``country`` and ``stage`` (before or after the upsert).
    Each step depends only on the path written by the previous step. The pre-upsert version is
    pruned from both outputs at the end.
    """
    spark = cities.sparkSession

    def export_and_count() -> DataFrame:
        export_cities(open_table(spark, table_path), export_path, replace=True)
        records = normalize_keys(scan_delimited(spark, export_path), ["country"])
        return checkpoint(quality_counters(records, "city", "population", ["country"]))

    publish_cities(cities, table_path)
    counts_before = export_and_count()
    upsert_cities(open_table(spark, table_path), updates, table_path)
    report_df = tagged_union(
        {"before": counts_before, "after": export_and_count()}, tag="stage"
    )
    for output_path in (table_path, export_path):
        PublishedFolder(spark, output_path).prune_own(keep_versions=1)
    return report_df.withColumnRenamed("n_rows", "n_records")


def diff_snapshots(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Write the changes between two snapshots of the city table, and read them back.

    See :func:`diff_tables`. Columns outside the city schema are ignored.
    """
    require_absent(spark, output_path)
    snapshots = (
        open_table(spark, path, SCHEMAS["cities"]) for path in (old_path, new_path)
    )
    changes = diff_tables(
        *(cities.select("row_id", *CITY_LAYOUT.names) for cities in snapshots)
    )
    changes.write.parquet(output_path)
    return _read_back(changes, output_path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return read_parquet(df.sparkSession, df.schema, path)
