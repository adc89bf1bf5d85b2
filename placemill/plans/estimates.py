"""Sketch, sampling and ML queries. These have error bounds rather than exact expected results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, log10

from placemill.functions.buckets import integer_log10
from placemill.functions.validity import has_valid_coordinates, has_name, is_valid
from placemill.operators import sampling, sketches
from placemill.operators.cleaning import distinct_rows, filter_valid
from placemill.operators.clustering.optimal import fit_near_optimal_clusters
from placemill.operators.joins import normalize_keys
from placemill.operators.learning.imputation import estimate_population
from placemill.operators.learning.region_codes import (
    predict_region_codes,
    with_listed_flag,
)
from placemill.operators.learning.segments import fit_segments
from placemill.sources.tables import read_table

# Labeled rows whose row_id is divisible by this value are held out for evaluation.
HOLDOUT_INTERVAL = 5


def approx_population_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of population, per country and overall.

    Uses one scan instead of the sort that exact percentiles need. Rank error is under 0.1% of ``n``.
    """
    valid_cities = filter_valid(_read_normalized_cities(spark, folder), "population")
    return sketches.approx_percentiles(
        valid_cities, "population", "country", [50, 90, 99]
    )


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct city names, per country and overall.

    The names themselves are not shuffled. The standard error is 0.8%, and ``n_rows`` is exact.
    """
    named_cities = _read_normalized_cities(spark, folder).filter(has_name("city"))
    estimates = sketches.approx_distinct(named_cities, "city", "country")
    return estimates.withColumnsRenamed({"n": "n_rows", "n_distinct": "n_names"})


def approx_frequent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find the names that occur in at least 0.5% of the named rows, counted to within 0.1%.

    Memory use is independent of the number of names. Names below 0.4% are never reported.
    """
    named_cities = read_table(spark, folder, "cities").filter(has_name("city"))
    return sketches.approx_frequent(named_cities, "city", share=0.005, error=0.001)


def approx_population_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five population centers whose squared error is within 7% of the optimum.

    Unlike the iterative fit, this doesn't depend on initialization and needs about two scans. The
    centers are means, not values from the data.
    """
    return fit_near_optimal_clusters(
        read_table(spark, folder, "cities"), "population", k=5
    )


def sample_by_size_class(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted stratified sample of up to 100 cities per order of magnitude of population.

    A uniform sample would contain almost no large cities. Multiply by ``weight`` to estimate totals.
    The sample is deterministic across runs.
    """
    bucketed_cities = filter_valid(
        read_table(spark, folder, "cities"), "population"
    ).select("row_id", "population", integer_log10("population").alias("decade"))
    return sampling.stratified_sample(bucketed_cities, "decade", "row_id", size=100)


def random_points(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 5,000 uniformly distributed points for each split of the points table.

    A point depends only on the seed, its split and its ``seq``, so any split can be regenerated.
    """
    splits = distinct_rows(read_table(spark, folder, "points"), ["split_id"])
    return sampling.random_points(splits, per_split=5000)


def learn_city_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into five segments by population and location.

    Log population, latitude and longitude are each scaled to unit variance so that no feature
    dominates. Results are deterministic across runs.
    """
    valid_cities = filter_valid(
        read_table(spark, folder, "cities"), "population"
    ).filter(has_valid_coordinates())
    features = [log10("population"), col("latitude"), col("longitude")]
    return fit_segments(valid_cities, features, k=5, key="row_id").select(
        "row_id", "segment"
    )


def impute_population(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate populations for the cities without one and for the holdout set.

    Missing populations bias totals downward. ``held_out`` rows have a known population that was
    excluded from training; compare it with ``estimate`` to measure the error.
    """
    cities = read_table(spark, folder, "cities")
    training_rows, prediction_rows = _train_test_split(
        cities, is_valid("population", "positive")
    )
    return estimate_population(training_rows, prediction_rows).select(
        "row_id", "held_out", "estimate"
    )


def predict_region_code(spark: SparkSession, folder: str) -> DataFrame:
    """Predict region codes for cities with no match in the regions table and for the holdout set.

    The predictions can recover cities that the region joins drop. ``held_out`` rows have a valid
    code that was excluded from training, so they can be used to measure accuracy.
    """
    geocoded_cities = read_table(spark, folder, "cities").filter(
        has_valid_coordinates()
    )
    flagged_cities = with_listed_flag(
        geocoded_cities, read_table(spark, folder, "regions")
    )
    training_rows, prediction_rows = _train_test_split(flagged_cities, col("listed"))
    return predict_region_codes(training_rows, prediction_rows).select(
        "row_id", "held_out", "predicted_code"
    )


def _read_normalized_cities(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_keys(read_table(spark, folder, "cities"), ["country"])


def _train_test_split(
    cities: DataFrame, has_label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows and the rest, where ``held_out`` marks the rows that have a label."""
    has_label = coalesce(has_label, lit(False))
    is_training = has_label & (col("row_id") % HOLDOUT_INTERVAL != 0)
    return cities.filter(is_training), cities.filter(~is_training).withColumn(
        "held_out", has_label
    )
