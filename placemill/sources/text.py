"""Line-based readers for text files.

Lines end with LF, CRLF or a lone CR. Text is UTF-8 unless a single-byte ``encoding`` is given, such
as ``ISO-8859-1``. A published output resolves to its current version.

Directories of city or region files follow the Spark and Hadoop convention of ignoring names that
start with ``_`` or ``.``. Directory trees and explicit file lists are read regardless of file name.

Raw data is often landed as Parquet first, with one row per line or per file. The ``read_``
functions treat a path ending in ``.parquet``, or a published table, as such a table and any other
path as text, so jobs accept either format.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    monotonically_increasing_id,
    raise_error,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from placemill.operators.numbering import running_totals
from placemill.operators.records import (
    CITY_LAYOUT,
    RecordLayout,
    explode_files,
    parse_records,
)
from placemill.operators.small_tables import skew_safe_join, create_local_table
from placemill.sources import trees
from placemill.sources.sinks import sort_for_files
from placemill.sources.tables import (
    SCHEMAS,
    open_table,
    require_streamable,
    stream_parquet,
    stream_reader,
)
from placemill.storage import files
from placemill.storage.versions import published_paths, resolve_input_paths
from placemill.storage.workspace import materialize

Paths = str | Sequence[str]

# Make file splits depend only on ``spark.sql.files.maxPartitionBytes``, not on the number of cores
# or the micro-batch size.
_FIXED_SPLIT_SETTINGS = {"spark.sql.files.minPartitionNum": "1"}


class TreeScanResult(NamedTuple):
    """The ``rows`` read from a tree, and the ``path`` and ``reason`` of each ``skipped`` entry."""

    rows: DataFrame
    skipped: DataFrame


def scan_lines(
    spark: SparkSession, paths: Paths, encoding: str | None = None
) -> DataFrame:
    """Read files and directories recursively into ``file_name`` and ``line`` columns."""
    return _scan(spark, _resolve_paths(spark, paths), encoding).select(
        "file_name", "line"
    )


def scan_delimited(
    spark: SparkSession,
    paths: Paths,
    layout: RecordLayout = CITY_LAYOUT,
    encoding: str | None = None,
) -> DataFrame:
    """Parse delimited files into typed columns, dropping headers and lines with too few fields."""
    return parse_records(scan_lines(spark, paths, encoding), layout).select(
        layout.names
    )


def scan_numbered_lines(
    spark: SparkSession,
    paths: Paths,
    encoding: str | None = None,
    annotate: Callable[[DataFrame], DataFrame] = lambda lines: lines,
) -> DataFrame:
    """Like :func:`scan_lines`, with a sequential 1-based ``line_id`` across files in path order.

    Large files are still read in parallel, and lines are not shuffled. The lines are materialized
    before numbering because Spark may split the files differently on each read. Columns added by
    ``annotate`` are materialized along with them.
    """
    lines = materialize(
        annotate(_scan(spark, _resolve_paths(spark, paths), encoding)), "lines"
    )
    split_keys = ["file_name", "_start"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.min("_tick").alias("first")
    )
    id_offset = col("running_n") - col("n") - col("first") + 1
    id_offsets = running_totals(split_stats, split_keys, sums=["n"]).select(
        *split_keys, id_offset.alias("_shift")
    )
    line_id = (col("_tick") + col("_shift")).alias("line_id")
    return skew_safe_join(lines, id_offsets, split_keys).select(
        line_id, *lines.drop("_start", "_tick").columns
    )


def scan_tree(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    everything: bool = False,
) -> TreeScanResult:
    """Like :func:`scan_lines`, but read every file in a directory tree, including hidden files.

    Only metadata that :mod:`placemill.sources.bookkeeping` identifies by content is skipped. With
    ``everything``, nothing is skipped.
    """
    roots = [path] if everything else published_paths(spark, path) or [path]
    listing = trees.list_tree(spark, roots, data_only=not everything)
    readable_roots = [
        root for root in roots if not trees.looks_like_stream_output(spark, root)
    ]
    visible_lines = _scan(spark, list(map(files.escape_glob, readable_roots)), encoding)
    hidden_lines = _scan_hidden(listing.files.filter("is_hidden"), encoding)
    return TreeScanResult(
        visible_lines.union(hidden_lines).select("file_name", "line"), listing.skipped
    )


def number_file_lines(listing: DataFrame, encoding: str | None = None) -> DataFrame:
    """Return ``path``, a 1-based ``line_no`` and the unmodified ``line`` for the listed files.

    Lines are not shuffled. A file with multiple splits is read twice, first to count its lines.
    """
    large_files = listing.filter(
        col("size") > trees.get_max_partition_bytes(listing.sparkSession)
    )
    split_counts = (
        trees.read_file_lines(large_files, keep_bom=True)
        .groupBy("path", "offset")
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy("path").orderBy("offset"))
    line_offsets = split_counts.select(
        "path", "offset", (running_count - col("count")).alias("earlier")
    )
    line_no = (zeroifnull("earlier") + col("line_index") + 1).alias("line_no")
    lines = trees.read_file_lines(listing, keep_bom=True)
    lines_with_offsets = skew_safe_join(lines, line_offsets, ["path", "offset"], "left")
    return lines_with_offsets.select(
        "path", line_no, _decode_line(col("line"), encoding)
    )


def scan_listed_files(
    spark: SparkSession, paths: Sequence[str], encoding: str | None = None
) -> DataFrame:
    """Read the lines of a list of files, which may contain duplicates.

    ``file_id`` is the 1-based position in the list, and ``line_index`` is the sort key within a
    file. A published text output counts as one file.
    """
    file_entries = [
        (file_id, file, files.file_uri(spark, file))
        for file_id, path in enumerate(paths, start=1)
        for file in _files_of(spark, path)
    ]
    paths_by_uri = {uri: file for _, file, uri in file_entries}
    hidden_uris = {
        uri
        for uri, file in paths_by_uri.items()
        if trees.is_hidden(file.rpartition("/")[2])
    }
    visible_patterns = [
        files.escape_glob(file)
        for uri, file in paths_by_uri.items()
        if uri not in hidden_uris
    ]
    scans = [_scan(spark, visible_patterns, encoding)]
    if hidden_uris:
        hidden_listing = [
            (uri, "", files.size_in_bytes(spark, paths_by_uri[uri]))
            for uri in hidden_uris
        ]
        hidden_listing = create_local_table(
            spark, hidden_listing, "uri string, path string, size bigint"
        )
        scans.append(_scan_hidden(hidden_listing, encoding))
    listing = create_local_table(
        spark, file_entries, "file_id bigint, file string, file_name string"
    )
    lines = skew_safe_join(
        reduce(DataFrame.union, scans), listing.drop("file"), ["file_name"]
    )
    line_index = struct("file_name", "_start", "_tick").alias("line_index")
    return lines.select("file_id", line_index, "line")


def read_lines(
    spark: SparkSession, path: str, numbered: bool = False, encoding: str | None = None
) -> DataFrame:
    """Read lines from text files or a table of lines, with a ``line_id`` if ``numbered``."""
    if not _is_table(spark, path):
        return (scan_numbered_lines if numbered else scan_lines)(spark, path, encoding)
    lines = open_table(spark, path, SCHEMAS["city_lines"])
    return lines if numbered else lines.drop("line_id")


def store_lines(
    spark: SparkSession,
    path: str,
    annotate: Callable[[DataFrame], DataFrame],
    encoding: str | None = None,
) -> DataFrame:
    """Materialize numbered :func:`read_lines` output once, with the columns ``annotate`` adds."""
    if _is_table(spark, path):
        return materialize(annotate(read_lines(spark, path, numbered=True)), "lines")
    return scan_numbered_lines(spark, path, encoding, annotate)


def read_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct ``file_name`` of :func:`read_lines`. Text files are listed, not read."""
    if _is_table(spark, path):
        return read_lines(spark, path).select("file_name").distinct()
    listing = spark.read.format("binaryFile").load(
        resolve_input_paths(spark, path), recursiveFileLookup=True
    )
    return listing.select(col("_metadata.file_path").alias("file_name"))


def read_tree(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    everything: bool = False,
) -> TreeScanResult:
    """Read ``file_id`` and ``line`` from a directory tree or a table with one row per file."""
    if _is_table(spark, path):
        lines = explode_files(_read_whole_files(spark, path)).drop("line_index")
        return TreeScanResult(
            lines, create_local_table(spark, [], trees.SKIPPED_SCHEMA)
        )
    lines, skipped = scan_tree(spark, path, encoding, everything)
    return TreeScanResult(lines.withColumnRenamed("file_name", "file_id"), skipped)


def read_in_order(
    spark: SparkSession,
    paths: Sequence[str],
    num_files: int | None = None,
    encoding: str | None = None,
) -> DataFrame:
    """Read ``file_id`` and ``line``, sorted for writing, from listed files or a table of files.

    A table with one row per file is sorted before it is exploded into lines, so each file is split
    only once and the sort never compares individual lines.
    """
    if len(paths) == 1 and _is_table(spark, paths[0]):
        lines = explode_files(
            sort_for_files(_read_whole_files(spark, paths[0]), ["file_id"], num_files)
        )
    else:
        unsorted_lines = scan_listed_files(spark, paths, encoding)
        lines = sort_for_files(unsorted_lines, ["file_id", "line_index"], num_files)
    return lines.select("file_id", "line")


def read_line_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    numbered: bool = True,
    encoding: str | None = None,
) -> DataFrame:
    """Stream lines from a directory or a table of lines, with a ``line_id`` if ``numbered``.

    For text input, IDs start at a hash of the file path and increase monotonically, with gaps,
    within the file. They are independent of arrival order and cluster size.
    """
    if _is_table(spark, path):
        lines = stream_parquet(spark, path, SCHEMAS["city_lines"], files_per_batch)
        return lines if numbered else lines.drop("line_id")
    require_streamable(spark, path)
    if numbered:
        spark = SparkSession(
            spark.sparkContext,
            spark._jsparkSession.cloneSession(),
            _FIXED_SPLIT_SETTINGS,
        )
    # A split of n bytes has at most n + 1 lines, so the ID ranges of adjacent splits never overlap.
    path_hash = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    lines = (
        stream_reader(spark, files_per_batch)
        .text(path, recursiveFileLookup=True)
        .select(
            (path_hash + 2 * col("_metadata.file_block_start")).alias("line_id"),
            col("_metadata.file_path").alias("file_name"),
            _decode_line(col("value"), encoding),
        )
    )
    return _add_split_line_offsets(lines) if numbered else lines.drop("line_id")


def _add_split_line_offsets(lines: DataFrame) -> DataFrame:
    """Add each line's index within its split to the split's base ``line_id``."""

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_split = {}
        for batch in batches:
            ids = batch["line_id"].to_numpy().copy()
            for split_ids in np.split(ids, np.flatnonzero(np.diff(ids)) + 1):
                offset = counts_by_split.get(split_ids[0], 0)
                counts_by_split[split_ids[0]] = offset + len(split_ids)
                split_ids += offset + np.arange(len(split_ids))
            yield batch.set_column(0, "line_id", pa.array(ids))

    return lines.mapInArrow(add_offsets, lines.schema.toNullable())


def _is_table(spark: SparkSession, path: str) -> bool:
    if published := published_paths(spark, path):
        first_path = published[0]
        return first_path.endswith(".parquet") or files.has_match(
            spark, first_path, "part-00000-*.parquet"
        )
    return path.rstrip("/").endswith(".parquet")


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    table = open_table(spark, path, SCHEMAS["source_files"])
    text = coalesce("file_text", raise_error("the input is not a table of whole files"))
    return table.select("file_id", text.alias("file_text"))


def _resolve_paths(spark: SparkSession, paths: Paths) -> list[str]:
    paths = [paths] if isinstance(paths, str) else paths
    return [pattern for path in paths for pattern in resolve_input_paths(spark, path)]


def _files_of(spark: SparkSession, path: str) -> list[str]:
    """Return the path itself if it is a file, or the data files of a published text output."""
    if files.is_file(spark, path):
        return [path]
    if not (folders := published_paths(spark, path)):
        raise FileNotFoundError(f"{path} is not a file")
    if files.is_file(spark, folders[0]):
        return folders
    return [
        files.join_path(folder, name)
        for folder in folders
        for name in files.list_names(spark, folder)
        if not trees.is_hidden(name)
    ]


def _decode_line(line: Column, encoding: str | None) -> Column:
    return (decode(line.cast("binary"), encoding) if encoding else line).alias("line")


def _scan(spark: SparkSession, patterns: list[str], encoding: str | None) -> DataFrame:
    """Read each line with its file path, split offset and an ID that increases within the split."""
    return spark.read.text(patterns, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_tick"),
        _decode_line(col("value"), encoding),
    )


def _scan_hidden(listing: DataFrame, encoding: str | None) -> DataFrame:
    """Read hidden files that Spark skips, with columns matching :func:`_scan` by position."""
    lines = trees.read_file_lines(listing)
    return lines.select(
        "uri", "offset", "line_index", _decode_line(col("line"), encoding)
    )
