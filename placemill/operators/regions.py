"""Reports that join cities to the region lookup table.

Join keys are case-insensitive, and duplicate lookup rows do not affect results. For totals, cities
are aggregated to one row per key before the join, so a hot region cannot skew it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    regexp_replace,
    trim,
    when,
)

from placemill.functions.aggregates import quality_metrics, sum_or_zero, summary_columns
from placemill.functions.validity import has_valid_coordinates, has_name, is_valid
from placemill.operators.cleaning import filter_valid
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.small_tables import skew_safe_join
from placemill.operators.topk import top_k_per_group, with_top_name


def aggregate_by_region(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by the case-normalized region key."""
    return normalize_keys(df, REGION_KEY).groupBy(*REGION_KEY).agg(*aggregates)


def build_region_name_lookup(regions_df: DataFrame) -> DataFrame:
    """Return one row per region key with its minimum non-empty name, or null if it has none."""
    return aggregate_by_region(
        regions_df, F.min(_non_empty_region_name()).alias("region_name")
    )


def with_region_names(
    totals_df: DataFrame, regions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``region_name`` after the normalized key columns of an aggregated table."""
    other_cols = [name for name in totals_df.columns if name not in REGION_KEY]
    joined_df = totals_df.join(build_region_name_lookup(regions_df), REGION_KEY, how)
    return joined_df.select(*REGION_KEY, "region_name", *other_cols)


def region_population_stats(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute population statistics of named cities for every listed region, even empty ones."""
    valid_df = filter_valid(cities_df, "population", "not_sentinel", name="city")
    stats_df = aggregate_by_region(valid_df, *summary_columns("population"))
    return with_region_names(stats_df, regions_df, "right").fillna({"n": 0})


def largest_city_per_region(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return each listed region's most populous named city and its ``share`` of named cities' total."""
    valid_df = filter_valid(cities_df, "population", name="city")
    share = F.max("population") / F.sum(col("population").cast("double"))
    totals_df = aggregate_by_region(
        valid_df, F.max("population").alias("population"), share.alias("share")
    )
    normalized_df = normalize_keys(valid_df, REGION_KEY)
    largest_df = with_top_name(
        totals_df, normalized_df, REGION_KEY, "population", "city"
    )
    return with_region_names(
        largest_df.select(*REGION_KEY, "city", "population", "share"), regions_df
    )


def top_regions(cities_df: DataFrame, regions_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most populous listed regions, breaking ties by descending key."""
    totals_df = aggregate_by_region(
        filter_valid(cities_df, "population"),
        count("*").alias("n_cities"),
        F.sum("population").alias("total_pop"),
    )
    order_by = [desc(name) for name in ("total_pop", *REGION_KEY)]
    return top_k_per_group(with_region_names(totals_df, regions_df), order_by, k)


def region_file_totals(
    records_df: DataFrame, regions_df: DataFrame, file_col: str
) -> DataFrame:
    """Total the populated records, their source files and population per key, listed or not."""
    totals_df = aggregate_by_region(
        filter_valid(records_df, "population"),
        count("*").alias("n_cities"),
        count_distinct(file_col).alias("n_files"),
        F.sum("population").alias("total_pop"),
    )
    return with_region_names(totals_df, regions_df, "left")


def region_key_audit(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Return every key in either table with its row counts and highest-priority ``status``."""
    city_counts_df = aggregate_by_region(cities_df, count("*").alias("n_cities"))
    region_counts_df = aggregate_by_region(
        regions_df,
        count("*").alias("n_region_rows"),
        count_distinct(_non_empty_region_name()).alias("n_names"),
    )
    status = (
        when(col("n_region_rows") == 0, "unlisted")
        .when(col("n_names") > 1, "conflict")
        .when(col("n_region_rows") > 1, "repeated")
        .when(col("n_cities") == 0, "unused")
        .otherwise("ok")
    )
    return (
        city_counts_df.join(region_counts_df, REGION_KEY, "full")
        .fillna(0)
        .withColumn("status", status)
    )


def find_key_repairs(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Find unmatched cities whose key matches a region when ignoring padding and leading zeros.

    Adds ``listed_country``, ``listed_code`` and ``region_name``. Only complete, unpadded keys are
    suggested, and ambiguous matches are skipped.
    """
    relaxed_keys = {
        "_country": trim("country"),
        "_code": regexp_replace(trim("region_code"), "^0+(.)", "$1"),
    }
    lookup_df = build_region_name_lookup(regions_df)
    is_clean_country, is_clean_code = (
        has_name(key) & (col(key) == trim(key)) for key in REGION_KEY
    )
    candidates_df = (
        lookup_df.filter(is_clean_country & is_clean_code)
        .withColumns(relaxed_keys)
        .groupBy(*relaxed_keys)
        .agg(
            count("*").alias("_fits"),
            F.min("country").alias("listed_country"),
            F.min("region_code").alias("listed_code"),
            F.min("region_name").alias("region_name"),
        )
        .filter(col("_fits") == 1)
    )
    normalized_df = normalize_keys(cities_df, REGION_KEY)
    unmatched_df = skew_safe_join(
        normalized_df, lookup_df.select(REGION_KEY), REGION_KEY, "anti"
    )
    return skew_safe_join(
        unmatched_df.withColumns(relaxed_keys), candidates_df, list(relaxed_keys)
    ).drop(*relaxed_keys, "_fits")


def summarize_country_quality(cities_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Count, per country, the rows with a name, a population, coordinates and a listed region."""
    region_metrics_df = aggregate_by_region(
        cities_df,
        count("*").alias("n_rows"),
        *quality_metrics("city", "population"),
        count_if(has_valid_coordinates()).alias("n_located"),
    )
    metric_cols = [name for name in region_metrics_df.columns if name not in REGION_KEY]
    return (
        region_metrics_df.join(
            aggregate_by_region(regions_df, count("*").alias("listings")),
            REGION_KEY,
            "left",
        )
        .groupBy("country")
        .agg(
            *[F.sum(name).alias(name) for name in metric_cols],
            sum_or_zero(when(col("listings") > 0, col("n_rows"))).alias("n_matched"),
        )
    )


def find_duplicate_names(cities_df: DataFrame) -> DataFrame:
    """Find city names that appear on multiple rows, with their region and country counts.

    Each level is rolled up from the one below. Two distinct counts in one aggregation would instead
    triple the rows before the first shuffle.
    """
    row_count = F.sum("n_rows").alias("n_rows")
    max_population = F.max("max_population").alias("max_population")
    valid_population = when(is_valid("population", "positive"), col("population"))
    return (
        normalize_keys(cities_df.filter(has_name("city")), REGION_KEY)
        .groupBy("city", *REGION_KEY)
        .agg(
            count("*").alias("n_rows"), F.max(valid_population).alias("max_population")
        )
        .groupBy("city", "country")
        .agg(row_count, count("*").alias("n_regions"), max_population)
        .groupBy("city")
        .agg(
            row_count,
            F.sum("n_regions").alias("n_regions"),
            count("*").alias("n_countries"),
            max_population,
        )
        .filter(col("n_rows") >= 2)
    )


def _non_empty_region_name() -> Column:
    return when(has_name("region_name"), col("region_name"))
