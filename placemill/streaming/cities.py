"""Streaming jobs over raw city lines and typed city records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from placemill.functions.aggregates import sum_or_zero
from placemill.operators.cleaning import clean_records
from placemill.operators.clustering.assignment import assign_nearest, number_centers
from placemill.operators.histograms import log_histogram_stats
from placemill.operators.joins import REGION_KEY, lookup_left, normalize_keys
from placemill.operators.quality import quality_counters
from placemill.operators.records import parse_records
from placemill.operators.topk import ranked_top_k
from placemill.sources.tables import SCHEMAS, stream_parquet
from placemill.storage.workspace import checkpoint
from placemill.streaming.runtime import (
    SMALL_STATE_SETTINGS,
    RunningStream,
    append_table,
    fold_summary,
    publish_aggregate,
)

TOP_CITIES_SCHEMA = "rank int, city string, population bigint"
ADAPTED_CENTERS_SCHEMA = (
    "cluster int, initial_center double, center double, n bigint, weight double"
)
DEFAULT_FILES_PER_STEP = 64
DEFAULT_HALF_LIFE = 1_000_000.0


def start_cleaning(
    lines: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Parse city lines and append the populated places, with their source, to a typed table."""
    place_cols = ["line_id", "file_name", "city", "latitude", "longitude"]
    places = clean_records(parse_records(lines), place_cols, "population")
    return append_table(places, output, interval)


def start_log_histogram(
    lines: DataFrame,
    output: str,
    base: float | None = None,
    interval: str | None = None,
) -> RunningStream:
    """Publish a running log-scale population histogram of the city lines."""
    histogram = log_histogram_stats(parse_records(lines), "population", base)
    return publish_aggregate(histogram, output, interval, SMALL_STATE_SETTINGS)


def start_quality_counters(
    cities: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Publish running data quality counters per country."""
    group_cols = ["country"]
    counters = quality_counters(
        normalize_keys(cities, group_cols), "city", "population", group_cols
    )
    return publish_aggregate(counters, output, interval, SMALL_STATE_SETTINGS)


def start_region_lookup(
    cities: DataFrame, regions: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Append each record with its region name (``''`` if unknown) and a ``matched`` flag."""
    enriched = lookup_left(
        cities, regions, REGION_KEY, "region_name", rule="both_countries"
    )
    return append_table(
        enriched.select("row_id", "city", "region_name", "matched"), output, interval
    )


def start_top_cities(
    cities: DataFrame, output: str, k: int = 10, interval: str | None = None
) -> RunningStream:
    """Publish the ``k`` most populous cities so far. The published list is the only state."""

    def merge_top_k(batch_df: DataFrame, top_k_df: DataFrame) -> DataFrame:
        return ranked_top_k(
            batch_df.unionByName(top_k_df.drop("rank")), "population", "city", k
        )

    candidates = cities.select("city", "population")
    return fold_summary(candidates, output, TOP_CITIES_SCHEMA, merge_top_k, interval)


def start_center_adaptation(
    table: str,
    centers: DataFrame,
    output: str,
    files_per_step: int = DEFAULT_FILES_PER_STEP,
    half_life: float = DEFAULT_HALF_LIFE,
    interval: str | None = None,
) -> RunningStream:
    """Update a stored model's population centres as a city table grows, and publish them.

    This is mini-batch k-means: each micro-batch's values are assigned to their nearest centres, and
    each centre is the weighted mean of all values assigned to it. The accumulated ``weight`` halves
    every ``half_life`` values, while ``n`` is a count without decay. Each micro-batch reads the
    oldest ``files_per_step`` unprocessed files. Batch boundaries affect the model, so this function
    opens the table itself, and the same backlog gives the same centres on any cluster.
    """
    if files_per_step < 1 or not half_life > 0:
        raise ValueError("files_per_step and half_life must be above 0")
    cities = stream_parquet(
        centers.sparkSession, table, SCHEMAS["cities"], files_per_step
    )
    initial_model = number_centers(centers).withColumns(
        {"initial_center": col("center"), "n": lit(0), "weight": lit(0.0)}
    )

    def update_centers(batch_df: DataFrame, model: DataFrame) -> DataFrame:
        residual_sum = F.sum(col("population") - col("center")).alias("pull")
        batch_stats = checkpoint(
            assign_nearest(batch_df, "population", model)
            .groupBy("center")
            .agg(count("*").alias("arrived"), residual_sum)
        )
        decay_factor = 0.5 ** (
            batch_stats.agg(sum_or_zero("arrived")).first()[0] / half_life
        )
        weight = col("weight") * decay_factor + col("arrived")
        shift = coalesce(try_divide("pull", weight), lit(0.0))
        return (
            model.join(batch_stats, "center", "left")
            .fillna({"arrived": 0})
            .select(
                "cluster",
                "initial_center",
                (col("center") + shift).alias("center"),
                (col("n") + col("arrived")).alias("n"),
                weight.alias("weight"),
            )
        )

    populations = cities.select("population")
    return fold_summary(
        populations,
        output,
        ADAPTED_CENTERS_SCHEMA,
        update_centers,
        interval,
        initial=initial_model,
    )
