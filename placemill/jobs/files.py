"""Jobs that compact, merge or aggregate many small text files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placemill.operators.numbering import number_rows
from placemill.operators.records import parse_records
from placemill.operators.regions import region_file_totals
from placemill.sources.sinks import compact_files, write_lines
from placemill.sources.text import TreeScanResult, read_in_order, read_tree, scan_lines
from placemill.storage.files import escape_glob, read_parquet, require_absent
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import checkpoint


@dataclass(frozen=True)
class MergedText:
    """The merged rows (``line``, ``file_id``) and the directory storing them in file name order."""

    lines: DataFrame
    folder: str


def compact_tree(
    spark: SparkSession,
    input_dir: str,
    output: str,
    num_files: int,
    encoding: str | None = None,
    include_all_files: bool = False,
) -> TreeScanResult:
    """Compact a directory tree into at most ``num_files`` files and return the lines read back.

    Unlike plain concatenation, a last line with no trailing newline is never joined to the next
    file's first line. Metadata files such as checksums are skipped and reported unless
    ``include_all_files`` is set.
    """
    require_absent(spark, output)
    lines_df, skipped_files = read_tree(spark, input_dir, encoding, include_all_files)
    compact_files(lines_df, output, num_files)
    return TreeScanResult(scan_lines(spark, escape_glob(output)), skipped_files)


def merge_files(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    num_files: int | None = None,
    numbered: bool = False,
    encoding: str | None = None,
) -> MergedText:
    """Concatenate files in the given order, overwriting any existing output.

    If ``numbered`` is set, the returned lines include ``position``, at the cost of a checkpoint.
    """
    lines_df = read_in_order(spark, paths, num_files, encoding)
    with PublishedFolder(spark, output).replacement() as version_dir:
        lines_df = checkpoint(lines_df) if numbered else lines_df
        write_lines(lines_df, version_dir)
    return MergedText(number_rows(lines_df) if numbered else lines_df, output)


def write_region_totals(
    spark: SparkSession,
    input_dir: str,
    regions_df: DataFrame,
    output: str,
    encoding: str | None = None,
    include_all_files: bool = False,
) -> TreeScanResult:
    """Write the city count, file count and total population of populated cities per region key."""
    require_absent(spark, output)
    lines_df, skipped_files = read_tree(spark, input_dir, encoding, include_all_files)
    totals_df = region_file_totals(parse_records(lines_df), regions_df, "file_id")
    totals_df.write.parquet(output)
    return TreeScanResult(read_parquet(spark, totals_df.schema, output), skipped_files)
