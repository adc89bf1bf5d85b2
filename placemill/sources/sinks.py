"""Writers for text files and sorted tables.

The ``write_`` functions fail if the path already exists. The ``publish_`` functions replace the
previous version through a :class:`PublishedFolder`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from placemill.functions.columns import ColumnOrName, is_first_row_in_partition
from placemill.operators.ordering import sort_rows
from placemill.operators.records import format_lines
from placemill.storage.publishing import PublishedFolder

# Part file numbers are padded to five digits; beyond that, name order would not match sort order.
MAX_SORTED_FILES = 100_000

_BOM = "\N{BYTE ORDER MARK}"

# These options make the CSV writer output a single column verbatim. It quotes values that contain
# the separator or start with the comment character, and lines never contain a CR or LF.
_VERBATIM_CSV = {
    "sep": "\r",
    "comment": "\n",
    "lineSep": "\n",
    "quote": "",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_for_files(
    df: DataFrame, sort_cols: Sequence[ColumnOrName], num_files: int | None = None
) -> DataFrame:
    """Sort rows so that the output files are globally sorted when read in file name order."""
    if num_files and num_files > MAX_SORTED_FILES:
        raise ValueError(f"a sorted output has at most {MAX_SORTED_FILES} files")
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exceeds_limit = num_files is None and shuffle_partitions > MAX_SORTED_FILES
    return sort_rows(df, sort_cols, MAX_SORTED_FILES if exceeds_limit else num_files)


def write_lines(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write the ``line`` column as one UTF-8 text file per task, each with an optional header."""
    if header is not None:
        lines.select("line").toDF(header).write.options(**_VERBATIM_CSV).csv(
            path, header=True
        )
        return
    # Readers strip a BOM at the start of a file, so double it if the first line starts with one.
    has_leading_bom = is_first_row_in_partition() & col("line").startswith(_BOM)
    escaped_line = when(has_leading_bom, concat(lit(_BOM), "line")).otherwise(
        col("line")
    )
    lines.select(escaped_line).write.option("maxRecordsPerFile", 0).text(path)


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", header: bool = False
) -> None:
    """Write all columns as unquoted delimited fields, with an optional header row in each file."""
    write_lines(
        format_lines(df, df.columns, sep),
        path,
        sep.join(df.columns) if header else None,
    )


def write_report(
    summary: DataFrame,
    line: Column,
    order_by: str,
    path: str,
    header: str | None = None,
) -> None:
    """Write a precomputed summary, such as a histogram, as a single sorted text file."""
    lines = summary.select(lit(1).alias("part"), order_by, line.alias("line"))
    if header is not None:
        header_df = summary.sparkSession.range(0, 1, 1, 1)
        header_df = header_df.select(lit(0).alias("part"), lit(header).alias("line"))
        lines = lines.unionByName(header_df, allowMissingColumns=True)
    write_lines(lines.coalesce(1).sortWithinPartitions("part", order_by), path)


def compact_files(lines: DataFrame, path: str, num_files: int) -> None:
    """Write lines to at most ``num_files`` evenly sized files, in no particular order.

    Opening many small files is the bottleneck. ``repartition`` spreads those reads across the
    cluster, whereas ``coalesce`` would limit them to the few writer tasks.
    """
    if num_files < 1:
        raise ValueError(f"num_files must be at least 1, not {num_files}")
    write_lines(lines.select("line").repartition(num_files), path)


def publish_sorted(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[ColumnOrName],
    num_files: int | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Publish Parquet files that are globally sorted in file name order, and read them back.

    If ``keep_versions`` is set, versions published by this run that fall outside that retention
    limit are deleted.
    """
    store = PublishedFolder(df.sparkSession, path, keep_versions)
    with store.replacement() as folder:
        sort_for_files(df, sort_cols, num_files).write.option(
            "maxRecordsPerFile", 0
        ).parquet(folder)
    return store.read(df.schema)
