"""Queries that compact small files and export tables as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, octet_length

from placemill.functions.aggregates import sum_or_zero
from placemill.functions.formatting import format_fixed_decimals, sanitize_field
from placemill.jobs import files as jobs
from placemill.jobs.tables import export_cities
from placemill.operators import records
from placemill.operators.cleaning import distinct_rows
from placemill.sources import sinks
from placemill.sources.tables import read_table, table_path
from placemill.sources.text import scan_lines
from placemill.storage.workspace import scratch_path


def compact_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a directory tree of small files into at most four and count each output line.

    Many small files are slow to list and open. The counts show that no line was lost, modified or
    concatenated with the next.
    """
    input_path = table_path(folder, "source_files")
    output_path = scratch_path(spark, "compacted")
    compacted = jobs.compact_tree(spark, input_path, output_path, num_files=4)
    return distinct_rows(compacted.rows, ["line"], count="n")


def compact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw city lines to at most one file per core and return line and byte counts."""
    output_path = scratch_path(spark, "compacted")
    num_files = spark.sparkContext.defaultParallelism
    sinks.compact_files(read_table(spark, folder, "city_lines"), output_path, num_files)
    return scan_lines(spark, output_path).agg(
        count("*").alias("n_lines"),
        sum_or_zero(octet_length("line") + 1).alias("n_bytes"),
    )


def merge_files_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the small files in listing order and return the numbered output lines.

    Use this when line order matters. ``line_no`` starts at 1 and continues across files. A file
    that is listed twice is included twice.
    """
    input_paths = [table_path(folder, "source_files")]
    output_path = scratch_path(spark, "merged")
    merged = jobs.merge_files(spark, input_paths, output_path, numbered=True)
    return merged.lines.select(col("position").alias("line_no"), "file_id", "line")


def small_files_to_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the city count and total population per region from the small files.

    Builds the report directly from unsorted raw files. Free-text notes and malformed lines are
    skipped. Regions missing from the lookup table are kept with a null name.
    """
    input_path = table_path(folder, "source_files")
    regions = read_table(spark, folder, "regions")
    return jobs.write_region_totals(
        spark, input_path, regions, scratch_path(spark, "region-totals")
    ).rows


def export_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export the city table in the input format of the text jobs and return each row's line.

    The format has no quoting, so commas and line breaks in names are replaced with spaces.
    Coordinates have seven decimal places, and each file starts with the header.
    """
    return export_cities(
        read_table(spark, folder, "cities"), scratch_path(spark, "export")
    )


def format_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each city as ``city,latitude,longitude<TAB>population``."""
    fields = [
        "city",
        format_fixed_decimals("latitude", 7),
        format_fixed_decimals("longitude", 7),
        "population",
    ]
    cities = read_table(spark, folder, "cities")
    return records.format_lines(cities, fields, [",", ",", "\t"], keep=["row_id"])


def write_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``row_id<TAB>city<TAB>population`` for each city and read the lines back."""
    cities = read_table(spark, folder, "cities")
    output_path = scratch_path(spark, "delimited")
    sanitized_name = sanitize_field("city", "\t").alias("city")
    sinks.write_delimited(
        cities.select("row_id", sanitized_name, "population"), output_path
    )
    return scan_lines(spark, output_path).select("line")
