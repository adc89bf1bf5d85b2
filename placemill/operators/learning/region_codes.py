"""Region code prediction from coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, shiftright, struct

from placemill.functions.keys import key_part
from placemill.functions.validity import has_valid_coordinates
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.learning.backoff import explode_levels, with_backoff_prediction
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure

_CELLS_PER_DEGREE = 4
# Cell size per level, as a bit shift of the finest grid. The first level covers a whole country.
_CELL_SIZE_SHIFTS = (11, 4, 2, 1, 0)


def with_listed_flag(places: DataFrame, regions: DataFrame) -> DataFrame:
    """Normalize the region key and add ``listed``: it is in ``regions`` and has no empty part."""
    is_complete = (col("country") != "") & (col("region_code") != "")
    keys = (
        normalize_keys(regions, REGION_KEY)
        .filter(is_complete)
        .select(*REGION_KEY)
        .distinct()
    )
    listed_keys = keys.withColumn("listed", lit(True))
    flagged = skew_safe_join(
        normalize_keys(places, REGION_KEY), listed_keys, REGION_KEY, "left"
    )
    return flagged.fillna({"listed": False})


def predict_region_codes(training: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``predicted_code``, keeping places with valid coordinates in a country with training rows.

    The prediction is the most frequent code among the country's training rows in the smallest
    non-empty grid cell containing the place; ties go to the lowest code. Like a nearest-neighbour
    vote, this handles regions of any shape, but it needs only counts and equi-joins.
    """
    levels = [
        ["_country", shiftright("_row", shift), shiftright("_column", shift)]
        for shift in _CELL_SIZE_SHIFTS
    ]
    cell_key = ["_country", "_row", "_column"]
    votes = (
        _with_grid_cell(training)
        .groupBy(*cell_key, key_part("region_code").alias("code"))
        .count()
    )
    model = checkpoint_and_measure(
        explode_levels(votes, levels)
        .groupBy("_group", "_level", "code")
        .agg((-F.sum("count")).alias("against"))
        .groupBy("_group", "_level")
        .agg(F.min(struct("against", "code"))["code"].alias("_answer"))
    )

    def pick_finest_level(level_codes: list[Column]) -> Column:
        return coalesce(*reversed(level_codes)).alias("predicted_code")

    predicted = with_backoff_prediction(
        _with_grid_cell(places), cell_key, model, levels, pick_finest_level
    )
    return predicted.filter(col("predicted_code").isNotNull()).drop(*cell_key)


def _with_grid_cell(places: DataFrame) -> DataFrame:
    return places.filter(has_valid_coordinates()).withColumns(
        {
            "_country": key_part("country"),
            "_row": floor((col("latitude") + 90) * _CELLS_PER_DEGREE),
            "_column": floor((col("longitude") + 180) * _CELLS_PER_DEGREE),
        }
    )
