"""Queries that run a streaming job over all available input and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.tables import read_model, read_table, stream_table, table_path
from placemill.storage.workspace import scratch_path
from placemill.streaming import cities, revisions


def stream_clean_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the stream of raw lines into a typed table of populated cities.

    New cities can be queried as soon as their file arrives. Each is appended exactly once.
    """
    lines, output_path = _prepare_stream(spark, folder, "city_lines")
    return cities.start_cleaning(lines, output_path).finish().drop("file_name")


def stream_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the population histogram from the stream of raw lines.

    The final result matches the batch report without reprocessing earlier lines.
    """
    lines, output_path = _prepare_stream(spark, folder, "city_lines")
    return cities.start_log_histogram(lines, output_path).finish()


def stream_quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running data quality counters per country over the city stream.

    This surfaces a drop in a provider's data quality while its records are still arriving.
    """
    records, output_path = _prepare_stream(spark, folder, "cities")
    return cities.start_quality_counters(records, output_path).finish()


def stream_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The running list of the ten most populous cities.

    Only the list itself is kept between batches. Repeats and ties are treated as in the batch job.
    """
    records, output_path = _prepare_stream(spark, folder, "cities")
    return cities.start_top_cities(records, output_path, k=10).finish()


def stream_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the city stream with region names.

    Unmatched cities are kept with ``matched`` set to false. The join is case-insensitive on country
    and case-sensitive on region code.
    """
    records, output_path = _prepare_stream(spark, folder, "cities")
    regions = read_table(spark, folder, "regions")
    return cities.start_region_lookup(records, regions, output_path).finish()


def stream_adapt_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the coarse model's cluster centres from the city stream.

    This keeps the model current without refitting. Starting from ``initial_center``, each step
    moves a centre towards the mean of its assigned cities, and the weight of older cities decays.
    """
    centers = read_model(spark, folder, "coarse")
    output_path = scratch_path(spark, "stream")
    return cities.start_center_adaptation(
        table_path(folder, "cities"), centers, output_path
    ).finish()


def stream_label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the update stream and label each update with its cluster in the coarse model.

    Deletes are excluded. An update without a population is kept with a null ``cluster``.
    """
    updates, output_path = _prepare_stream(spark, folder, "city_updates")
    return revisions.start_labelling(
        updates, read_model(spark, folder, "coarse"), output_path
    ).finish()


def stream_daily_update_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running statistics of the update stream by event date.

    ``n_late`` indicates how long a day's figures keep changing. Updates are deduplicated, and a
    late update is applied to its event date no matter how old that date is.
    """
    updates, output_path = _prepare_stream(spark, folder, "city_updates")
    return revisions.start_daily_stats(updates, output_path).finish()


def stream_latest_city_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a table of the latest update for each city.

    Updates are ordered by event time rather than arrival time, so a stale one can't undo a delete.
    """
    updates, output_path = _prepare_stream(spark, folder, "city_updates")
    projected_updates = updates.drop("sent_at", "accent_city", "latitude", "longitude")
    state = revisions.start_latest_state(projected_updates, output_path).finish()
    return state.select("row_id", *[name for name in state.columns if name != "row_id"])


def stream_revised_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally maintain the city table's histogram from the update stream.

    Each update retracts the city from its old bucket and adds it to the new one, so the histogram
    never needs a full recompute.
    """
    updates, output_path = _prepare_stream(spark, folder, "city_updates")
    initial_cities = read_table(spark, folder, "cities")
    return revisions.start_revised_histogram(
        updates, initial_cities, output_path
    ).finish()


def _prepare_stream(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, str]:
    return stream_table(spark, folder, table), scratch_path(spark, "stream")
