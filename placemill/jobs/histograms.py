"""Jobs that build population histograms from raw city files."""

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.buckets import DEFAULT_STEPS
from placemill.functions.formatting import join_fields
from placemill.operators import histograms
from placemill.operators.joins import normalize_keys
from placemill.operators.records import parse_records
from placemill.operators.small_tables import filter_by_keys, checkpoint_and_measure
from placemill.sources.sinks import write_report
from placemill.sources.text import read_file_names, read_lines
from placemill.storage.files import join_path, read_parquet, require_absent
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import checkpoint

# Column headers and separators for the histogram report.
_COLUMN_HEADERS = {
    "bucket": "Class",
    "n": "Count",
    "avg_value": "Avg",
    "max_value": "Max",
    "min_value": "Min",
}
_COLUMN_SEPARATORS = ("\t", "\t\t", "\t\t", "\t\t")


def write_log_histogram(
    spark: SparkSession,
    cities: str,
    output: str,
    mode: str = "count",
    base: float | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Write the city count per logarithmic population bucket, with a single header line.

    Any ``mode`` other than ``count`` adds each bucket's average, maximum and minimum population.
    ``base`` falls back to 10 if it is missing or at most 1.
    """
    require_absent(spark, output)
    build_histogram = (
        histograms.log_histogram if mode == "count" else histograms.log_histogram_stats
    )
    records_df = parse_records(read_lines(spark, cities, encoding=encoding))
    histogram_df = checkpoint(build_histogram(records_df, "population", base))
    columns = histogram_df.columns
    separators = _COLUMN_SEPARATORS[: len(columns) - 1]
    header = "".join(
        _COLUMN_HEADERS[name] + sep for name, sep in zip(columns, (*separators, ""))
    )
    write_report(
        histogram_df, join_fields(columns, separators), "bucket", output, header
    )
    return histogram_df


def write_subdecade_histogram(
    spark: SparkSession,
    cities: str,
    output: str,
    steps: int = DEFAULT_STEPS,
    encoding: str | None = None,
) -> DataFrame:
    """Write ``lower_bound<TAB>n,min,max,avg`` with ``steps`` bins per power of ten, zeros first."""
    require_absent(spark, output)
    records_df = parse_records(read_lines(spark, cities, encoding=encoding))
    histogram_df = checkpoint(
        histograms.subdecade_histogram(records_df, "population", steps)
    )
    columns = ["lower_bound", "n", "min_value", "max_value", "avg_value"]
    write_report(
        histogram_df, join_fields(columns, ["\t", ",", ",", ","]), "bin", output
    )
    return histogram_df


class StoredHistogram:
    """A population summary per country and bin, updated incrementally from batches of files.

    The summary and the list of merged files are published as a single version, so each file is
    counted exactly once even if resubmitted, and an interrupted merge is safe to retry.
    """

    _SCHEMAS = {
        "summary": (
            "country string, bin int, n bigint,"
            " sum_value bigint, min_value bigint, max_value bigint"
        ),
        "files": "file_name string",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = PublishedFolder(spark, path)

    def summary(self) -> DataFrame:
        """Return ``n``, ``sum_value``, ``min_value`` and ``max_value`` per country and bin."""
        return self._read("summary")

    def merged_files(self) -> DataFrame:
        """Return the ``file_name`` of every file included in the summary."""
        return self._read("files")

    def merge(self, lines_df: DataFrame, file_names_df: DataFrame | None = None) -> int:
        """Merge the lines of files not yet in the summary and return the number of new files.

        Pass the distinct file names as ``file_names_df`` to avoid scanning the lines for them.
        """
        self.store.settled()
        merged_files_df = self.merged_files()
        if file_names_df is None:
            file_names_df = lines_df.select("file_name").distinct()
        new_files = checkpoint_and_measure(
            file_names_df.join(merged_files_df, "file_name", "anti")
        )
        if new_files.rows:
            group_cols = ["country"]
            records_df = normalize_keys(
                parse_records(filter_by_keys(lines_df, new_files)), group_cols
            )
            batch_summary_df = histograms.bin_summary(
                records_df, "population", group_cols
            )
            summary_df = histograms.merge_summaries(
                self.summary().unionByName(batch_summary_df), [*group_cols, "bin"]
            )
            all_files_df = merged_files_df.union(new_files.table).hint("rebalance")
            with self.store.replacement(main="summary") as version_dir:
                summary_df.write.parquet(join_path(version_dir, "summary"))
                all_files_df.write.parquet(join_path(version_dir, "files"))
        return new_files.rows

    def _read(self, part: str) -> DataFrame:
        paths = self.store.result_paths(part) if self.store.current().paths else []
        return read_parquet(self.spark, self._SCHEMAS[part], *paths)


def merge_batch(
    spark: SparkSession, cities: str, store_path: str, encoding: str | None = None
) -> int:
    """Merge new files under ``cities`` into a :class:`StoredHistogram` and return their count."""
    lines_df = read_lines(spark, cities, encoding=encoding)
    file_names_df = read_file_names(spark, cities)
    return StoredHistogram(spark, store_path).merge(lines_df, file_names_df)
