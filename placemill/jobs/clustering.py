"""Jobs that cluster raw city records on numeric fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get

from placemill.functions.parsing import parse_number
from placemill.operators.cleaning import with_row_sum
from placemill.operators.clustering.assignment import with_cluster
from placemill.operators.clustering.fit import SUM_TOLERANCE, fit_model
from placemill.operators.clustering.iteration import FitResult
from placemill.operators.clustering.journal import FitJournal, save_centers
from placemill.operators.records import CITY_LAYOUT, FIELDS_COLUMN, with_fields
from placemill.sources.sinks import sort_for_files, write_lines
from placemill.sources.text import store_lines
from placemill.storage.files import join_path
from placemill.storage.publishing import PublishedFolder


@dataclass(frozen=True)
class ClusteredLines:
    """The published rows (``line_id, line, value, cluster``), the fit result and its directory.

    The sorted text files are directly under the output path. In ``folder``, ``iterations`` holds
    the cluster centers after each iteration, and ``centers.txt`` holds the final centers.
    """

    rows: DataFrame
    fit: FitResult
    folder: str


def cluster_field(
    spark: SparkSession,
    cities: str,
    output: str,
    k: int,
    field: int,
    num_files: int | None = None,
    encoding: str | None = None,
) -> ClusteredLines:
    """Cluster on the field at a zero-based index and publish ``line,cluster`` sorted by line.

    Records without a numeric value in that field are dropped. Any existing output is overwritten.
    """
    records_df = _stage_records(spark, cities, [field], encoding).filter(
        col("value").isNotNull()
    )
    return _fit_and_publish(records_df, output, k, 0.0, num_files)


def cluster_field_sum(
    spark: SparkSession,
    cities: str,
    output: str,
    k: int,
    fields: Sequence[int],
    num_files: int | None = None,
    encoding: str | None = None,
) -> ClusteredLines:
    """Like :func:`cluster_field`, but cluster on the sum of several fields.

    Records with a null sum are kept without a cluster label.
    """
    records_df = _stage_records(spark, cities, fields, encoding)
    return _fit_and_publish(records_df, output, k, SUM_TOLERANCE, num_files)


def _stage_records(
    spark: SparkSession, cities: str, fields: Sequence[int], encoding: str | None
) -> DataFrame:
    """Parse and materialize the text once, so that fitting scans only the numeric columns."""
    if not fields or min(fields) < 0:
        raise ValueError("give one or more field positions, counted from 0")
    numeric_cols = {
        f"_{i}": parse_number(get(FIELDS_COLUMN, field))
        for i, field in enumerate(fields)
    }

    def with_value(lines_df: DataFrame) -> DataFrame:
        summed_df = with_row_sum(
            with_fields(lines_df).withColumns(numeric_cols), list(numeric_cols), "value"
        )
        return summed_df.select(
            *lines_df.columns, "value", CITY_LAYOUT.is_record().alias("is_record")
        )

    lines_df = store_lines(spark, cities, with_value, encoding)
    return lines_df.filter("is_record").select("line_id", "line", "value")


def _fit_and_publish(
    records_df: DataFrame, output: str, k: int, tol: float, num_files: int | None
) -> ClusteredLines:
    spark = records_df.sparkSession
    with PublishedFolder(spark, output).replacement(main="lines") as version_dir:
        journal = FitJournal(spark, join_path(version_dir, "iterations"))
        fit = fit_model(records_df, "value", k, "line_id", tol, journal=journal)
        save_centers(spark, join_path(version_dir, "centers.txt"), fit.centers)
        clustered_df = with_cluster(records_df, "value", fit.centers)
        sorted_df = sort_for_files(
            clustered_df.select("line", "cluster"), ["line"], num_files
        )
        lines_df = sorted_df.select(concat_ws(",", "line", "cluster").alias("line"))
        write_lines(lines_df, join_path(version_dir, "lines"))
    return ClusteredLines(clustered_df, fit, version_dir)
