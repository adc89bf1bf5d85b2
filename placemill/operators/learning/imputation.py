"""Population imputation from country, region and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log10,
    ltrim,
    rint,
    struct,
    trim,
    when,
)

from placemill.functions.keys import key_part
from placemill.functions.validity import has_valid_coordinates
from placemill.operators.cleaning import filter_valid
from placemill.operators.learning.backoff import explode_levels, with_backoff_prediction
from placemill.operators.small_tables import checkpoint_and_measure

# The levels are country, region and one-degree grid cell within a region. Each weight is the
# pseudo-count, in rows, that a group at that level gives to its parent group's estimate.
_SHRINKAGE_WEIGHTS = {"_country": 10, "_region": 8, "_cell": 30}
# Fixed-point scale for summing logarithms as integers.
_LOG_SCALE = 10_000


def estimate_population(training: DataFrame, places: DataFrame) -> DataFrame:
    """Add an ``estimate`` of at least 1 to ``places``; null only without valid training rows.

    The model is a hierarchical mean of ``log10 population``. Each group's mean is shrunk towards
    its parent's, more strongly for smaller groups, so sparse, unseen and invalid keys fall back
    smoothly.
    """
    key_cols = list(_SHRINKAGE_WEIGHTS)
    levels = [key_cols[: depth + 1] for depth in range(len(key_cols))]
    scaled_log_population = rint(log10("population") * _LOG_SCALE).cast("bigint")
    cell_totals = (
        _with_normalized_key(filter_valid(training, "population"))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n"), F.sum(scaled_log_population).alias("units"))
    )
    model = checkpoint_and_measure(
        explode_levels(cell_totals, levels)
        .groupBy("_level", "_group")
        .agg(
            struct(F.sum("n").alias("n"), F.sum("units").alias("units")).alias(
                "_answer"
            )
        )
    )
    country_totals = model.table.filter(col("_level") == 0)
    global_mean = country_totals.agg(
        F.sum("_answer.units") / F.sum("_answer.n")
    ).first()[0]

    def compute_estimate(level_stats: list[Column]) -> Column:
        mean = lit(global_mean).cast("double")
        for stats, prior_weight in zip(level_stats, _SHRINKAGE_WEIGHTS.values()):
            total, count = (coalesce(stats[name], lit(0)) for name in ("units", "n"))
            mean = (total + prior_weight * mean) / (count + prior_weight)
        return F.pow(lit(10.0), mean / _LOG_SCALE).alias("estimate")

    return with_backoff_prediction(
        _with_normalized_key(places), key_cols, model, levels, compute_estimate
    ).drop(*key_cols)


def _with_normalized_key(places: DataFrame) -> DataFrame:
    """Add the grouping keys. Padding and leading zeros are irrelevant here, so are stripped."""

    def normalize_code(name: str) -> Column:
        return ltrim(trim(key_part(name)), lit("0"))

    cell = when(has_valid_coordinates(), floor("latitude") * 1000 + floor("longitude"))
    return places.withColumns(
        dict(
            zip(
                _SHRINKAGE_WEIGHTS,
                (normalize_code("country"), normalize_code("region_code"), cell),
            )
        )
    )
