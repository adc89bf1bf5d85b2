"""Queries that cluster cities by population and other features."""

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.validity import has_valid_coordinates
from placemill.jobs import clustering as jobs
from placemill.operators import cleaning
from placemill.operators.clustering import assignment, fit, reports, steps
from placemill.operators.clustering.grouped import fit_per_group
from placemill.operators.clustering.iteration import FitResult
from placemill.operators.clustering.journal import FitJournal, save_centers
from placemill.operators.clustering.points import fit_point_clusters
from placemill.operators.joins import REGION_KEY, normalize_keys
from placemill.operators.records import CITY_LAYOUT
from placemill.operators.regions import with_region_names
from placemill.sources.tables import read_model, read_table, table_path
from placemill.storage.workspace import scratch_path

NUM_CLUSTERS = 5
ROW_SUM_COLUMNS = ["population", "latitude", "longitude"]


def cluster_population_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the raw lines by population, then write and return them with cluster labels.

    The labels are five size classes learned from the data rather than set by fixed thresholds.
    Records without a population are dropped.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "clustered")
    field_index = CITY_LAYOUT.names.index("population")
    return jobs.cluster_field(
        spark, input_path, output_path, NUM_CLUSTERS, field_index
    ).rows.drop("value")


def cluster_column_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the raw lines by the sum of their numeric fields, then write and return all records.

    The summed fields are population, latitude and longitude. Records missing any of them are kept
    with a null label.
    """
    input_path = table_path(folder, "city_lines")
    output_path = scratch_path(spark, "clustered")
    field_indices = [CITY_LAYOUT.names.index(name) for name in ROW_SUM_COLUMNS]
    clustered = jobs.cluster_field_sum(
        spark, input_path, output_path, NUM_CLUSTERS, field_indices
    )
    return clustered.rows.withColumnRenamed("value", "column_sum")


def with_row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sum of population, latitude and longitude for each city."""
    row_sums = cleaning.with_row_sum(
        read_table(spark, folder, "cities"), ROW_SUM_COLUMNS
    )
    return row_sums.select("row_id", "column_sum")


def seed_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five distinct populations as initial cluster centers.

    Selecting them in ``row_id`` order instead of at random makes fitting deterministic.
    """
    return steps.seed_centers(
        read_table(spark, folder, "cities"), "population", NUM_CLUSTERS, "row_id"
    )


def assign_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each city its nearest center in the coarse model, or null if it has no population."""
    cities = read_table(spark, folder, "cities").select("row_id", "population")
    centers = read_model(spark, folder, "coarse")
    return assignment.assign_nearest(cities, "population", centers, how="left")


def assign_nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cities that have a population, each with its nearest center in the fine model.

    Applies a stored model without refitting it. Ties between two centers resolve to the lower
    center.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_model(spark, folder, "fine")
    labeled = assignment.assign_nearest(cities, "population", centers)
    return labeled.select("row_id", "cluster", "center")


def update_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Run one iteration from the coarse model and return the updated centers.

    The shift from ``old_center`` to ``center`` indicates how well the model still fits the data.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_model(spark, folder, "coarse")
    return steps.update_centers(cities, "population", centers)


def fit_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five latitude clusters on the cities with valid coordinates."""
    geocoded_cities = read_table(spark, folder, "cities").filter(
        has_valid_coordinates()
    )
    return fit.fit_clusters(geocoded_cities, "latitude", NUM_CLUSTERS, "row_id")


def fit_population_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five population clusters, save their centers, and return the model.

    Fitting stops when no center changes or after 100 iterations; ``converged`` indicates which.
    """
    return _to_model_table(
        spark, _fit_population_model(read_table(spark, folder, "cities"))
    )


def fit_sum_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five clusters on the sum of the numeric columns, then save and return the centers.

    Fitting stops when no center moves by more than 0.1 or after 100 iterations.
    """
    return _to_model_table(
        spark, _fit_row_sum_model(read_table(spark, folder, "cities"))
    )


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five population clusters and label the cities that have a population."""
    cities = read_table(spark, folder, "cities").select("row_id", "population")
    return assignment.label_clusters(
        cities, "population", _fit_population_model(cities).centers
    )


def label_sum_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five clusters on the sum of the numeric columns and label cities with a non-null sum."""
    cities = read_table(spark, folder, "cities")
    labeled = fit.label_sum_clusters(
        cities, ROW_SUM_COLUMNS, _fit_row_sum_model(cities).centers
    )
    return labeled.select("row_id", "column_sum", "cluster")


def resume_cluster_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from the coarse model for two iterations, resume, and return the full iteration history.

    Checkpointing avoids restarting a long fit from scratch. The resumed run uses only the state
    saved by the first run, and its result matches an uninterrupted fit.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_model(spark, folder, "coarse")
    journal = FitJournal(spark, scratch_path(spark, "journal"))
    fit.resume_fit(cities, "population", centers, journal, max_iter=2)
    return fit.history_to_dataframe(
        spark, fit.resume_fit(cities, "population", centers, journal)
    )


def cluster_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit population models with two to six clusters and return them with their errors.

    Use the elbow method to choose ``k``: pick the value beyond which ``sse`` barely decreases.
    """
    return fit.sweep_k(
        read_table(spark, folder, "cities"), "population", range(2, 7), "row_id"
    )


def hierarchical_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each city a population cluster and a subcluster within it.

    In a single-level fit, a few very large cities take up most of the clusters. The second level
    separates the many small cities.
    """
    cities = read_table(spark, folder, "cities")
    labeled = fit.assign_hierarchical_clusters(
        cities, "population", NUM_CLUSTERS, "row_id"
    )
    return labeled.select("row_id", "cluster", "subcluster")


def clusters_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fit small, medium and large population clusters separately for each country.

    What counts as a large city varies by country. A country with fewer than three distinct
    populations gets fewer clusters.
    """
    cities = normalize_keys(read_table(spark, folder, "cities"), ["country"])
    return fit_per_group(cities, "population", ["country"], 3, "row_id")


def cluster_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Fit five clusters on latitude and longitude, each centered on a city.

    The centers are actual city locations, so they can serve as hubs.
    """
    geocoded_cities = read_table(spark, folder, "cities").filter(
        has_valid_coordinates()
    )
    return fit_point_clusters(
        geocoded_cities, ["latitude", "longitude"], NUM_CLUSTERS, "row_id"
    )


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return population statistics and the largest city for each cluster of the coarse model.

    The profiles help interpret the cluster IDs. Empty clusters are omitted.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_model(spark, folder, "coarse")
    return reports.cluster_profiles(cities, "population", "city", centers)


def cluster_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the silhouette score of each cluster of the coarse model.

    ``silhouette`` ranges from -1 to 1 and is low when a cluster boundary splits a dense group of
    similar cities. Unlike the squared error, it doesn't improve just by adding centers.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_model(spark, folder, "coarse")
    return reports.silhouette_scores(cities, "population", centers)


def region_cluster_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each region's cities across the clusters of the coarse model.

    This distinguishes rural from urban regions. Only regions in the lookup table are included, and
    each region's shares sum to 1.
    """
    cities = normalize_keys(read_table(spark, folder, "cities"), REGION_KEY)
    shares = reports.cluster_distribution(
        cities, "population", REGION_KEY, read_model(spark, folder, "coarse")
    )
    return with_region_names(shares, read_table(spark, folder, "regions"))


def compare_center_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate how well each stored model fits the populations.

    All models are scored in a single scan for model selection. ``n_used`` below ``k`` means that
    some clusters are empty.
    """
    cities = read_table(spark, folder, "cities")
    centers = read_table(spark, folder, "centers")
    return reports.compare_models(cities, "population", centers, "model_name")


def _fit_population_model(cities: DataFrame) -> FitResult:
    return fit.fit_model(cities, "population", NUM_CLUSTERS, "row_id")


def _fit_row_sum_model(cities: DataFrame) -> FitResult:
    row_sums = cleaning.with_row_sum(cities, ROW_SUM_COLUMNS)
    return fit.fit_model(
        row_sums, "column_sum", NUM_CLUSTERS, "row_id", fit.SUM_TOLERANCE
    )


def _to_model_table(spark: SparkSession, model: FitResult) -> DataFrame:
    save_centers(spark, scratch_path(spark, "centers") + ".txt", model.centers)
    return fit.fit_to_dataframe(spark, model)
