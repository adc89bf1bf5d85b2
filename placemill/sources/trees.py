"""List and read every file in a directory tree, including hidden files.

Spark's readers skip names that start with ``_`` or ``.``, even when given explicitly. This module
lists and reads files on the executors using Arrow file systems instead (local, HDFS, S3, GCS and
Azure). Neither the listing nor the file contents are collected on a single node.
"""

import codecs
import logging
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from placemill.operators.small_tables import create_local_table
from placemill.sources import bookkeeping
from placemill.storage import files
from placemill.storage.manifests import get_hidden_result_paths
from placemill.storage.workspace import checkpoint

# Pickle by value so this module runs on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

CHUNK_BYTES = 4 << 20
SKIPPED_SCHEMA = "path string, reason string"

_ENTRY = "uri string, path string, size bigint, modified bigint, kind string, is_hidden boolean"
_ENTRIES_PER_BATCH = 10_000
# File extensions that Arrow decompresses automatically. These files are not splittable.
_COMPRESSED = r"\.(bz2|gz|lz4|zst)$"
# Number of bytes to read at a time when searching for a line ending.
_PROBE_BYTES = 1 << 16


class FileListing(NamedTuple):
    """The ``files`` in a tree, and the ``path`` and ``reason`` of each ``skipped`` entry."""

    files: DataFrame
    skipped: DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(uri, safe="%/:@")))


def child_uri(folder: str, relative_path: str) -> str:
    """Append a URL-encoded relative path to a directory URI."""
    return f"{folder.rstrip('/')}/{quote(relative_path)}"


def list_tree(
    spark: SparkSession, roots: Sequence[str], data_only: bool = False
) -> FileListing:
    """Recursively list all files under the roots, listing each directory level in parallel.

    Each file has a ``uri``, a ``path`` relative to its root, a ``size``, a ``modified`` time in
    nanoseconds, and an ``is_hidden`` flag that is set if Spark would skip it when reading the root.
    With ``data_only``, published outputs resolve to their current version, and metadata detected
    by :mod:`bookkeeping` is skipped.
    """
    entries = create_local_table(
        spark, [_root_entry(spark, root) for root in roots], _ENTRY
    )
    levels = [entries]
    num_folders = len(roots)
    num_skipped = 0
    is_folder = col("kind") == "folder"
    is_skipped = ~col("kind").isin("file", "folder")
    while num_folders:
        num_partitions = min(num_folders, spark.sparkContext.defaultParallelism)
        observation = Observation()
        children = (
            entries.filter(is_folder)
            .repartition(num_partitions)
            .mapInArrow(partial(_list_folders, data_only=data_only), _ENTRY)
        )
        metrics = count_if(is_folder).alias("folders"), count_if(is_skipped).alias(
            "skipped"
        )
        entries = checkpoint(children.observe(observation, *metrics))
        levels.append(entries)
        num_folders = observation.get["folders"]
        num_skipped = num_skipped + observation.get["skipped"]
    if num_skipped:
        log.warning(
            "skipped %d bookkeeping files and folders in %s",
            num_skipped,
            ", ".join(roots),
        )
    all_entries = reduce(DataFrame.union, levels)
    skipped_entries = all_entries.filter(is_skipped).select(
        "path", col("kind").alias("reason")
    )
    return FileListing(
        all_entries.filter("kind = 'file'").drop("kind"), skipped_entries
    )


def read_chunks(listing: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read files as ``path``, ``offset`` and ``content`` chunks. An empty file yields one chunk."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = locate(chunk.pop("uri"))
            with filesystem.open_input_file(path) as file:
                chunks.append(
                    chunk | {"content": file.read_at(chunk["length"], chunk["offset"])}
                )
            buffered_bytes += chunk["length"]
            if buffered_bytes >= chunk_bytes or len(chunks) >= _ENTRIES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(chunks)
                chunks, buffered_bytes = [], 0
        if chunks:
            yield pa.RecordBatch.from_pylist(chunks)

    schema = "path string, offset bigint, length bigint, content binary"
    return (
        _split_byte_ranges(listing, chunk_bytes)
        .mapInArrow(read_partition, schema)
        .drop("length")
    )


def read_file_lines(listing: DataFrame, keep_bom: bool = False) -> DataFrame:
    """Read each ``line`` of the listed files with its ``uri`` and ``path``.

    As in Spark's text reader, which uses the same line endings, large files are read in parallel
    splits of :func:`get_max_partition_bytes` bytes. A line belongs to the split it starts in, and
    carries that split's ``offset`` and its ``line_index`` within the split.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            line_index = 0
            for text in _read_line_blocks(
                split["uri"], split["offset"], split["offset"] + split.pop("length")
            ):
                strip_bom = split["offset"] == line_index == 0 and not keep_bom
                if lines := (
                    text.removeprefix(codecs.BOM_UTF8) if strip_bom else text
                ).splitlines():
                    blocks.append(split | {"first": line_index, "lines": lines})
                    line_index = line_index + len(lines)
                    buffered_bytes = buffered_bytes + len(text)
                if buffered_bytes >= CHUNK_BYTES or len(blocks) >= _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(blocks)
                    blocks, buffered_bytes = [], 0
        if blocks:
            yield pa.RecordBatch.from_pylist(blocks)

    split_bytes = get_max_partition_bytes(listing.sparkSession)
    size = col("size")
    splittable_size = when(
        col("uri").rlike(_COMPRESSED), least(size, lit(split_bytes))
    ).otherwise(size)
    return (
        _split_byte_ranges(listing.withColumn("size", splittable_size), split_bytes)
        .mapInArrow(
            read_partition,
            "uri string, path string, offset long, first long, lines array<binary>",
        )
        .select(
            "uri", "path", "offset", "first", posexplode("lines").alias("index", "line")
        )
        .selectExpr(
            "uri",
            "path",
            "offset",
            "first + index AS line_index",
            "string(line) AS line",
        )
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """How much of a file one task reads: ``spark.sql.files.maxPartitionBytes``."""
    return spark._jconf.filesMaxPartitionBytes()


def is_hidden(name: str, is_folder: bool = False) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    if is_folder and name.startswith(("_metadata", "_common_metadata")):
        return False
    return (
        name[:1] == "."
        or (name[:1] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def looks_like_stream_output(spark: SparkSession, root: str) -> bool:
    """Return whether Spark would treat a directory as file sink output and read only logged files."""
    log_folder = files.join_path(root, bookkeeping.STREAM_METADATA_DIR)
    return not files.is_file(spark, root) and files.exists(spark, log_folder)


def _split_byte_ranges(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into ``offset`` and ``length`` byte ranges, repartitioned by total file size.

    Spark would otherwise size partitions by these small rows rather than the bytes they refer to.
    """
    spark, size = listing.sparkSession, col("size")
    total_bytes = listing.agg(F.sum(size)).first()[0] or 0
    partition_bytes = max(get_max_partition_bytes(spark), CHUNK_BYTES)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // partition_bytes
    )
    offsets = sequence(lit(0), greatest(size - 1, lit(0)), lit(range_bytes))
    length = least(size - col("offset"), lit(range_bytes)).alias("length")
    ranges = listing.withColumn("offset", explode(offsets))
    return ranges.select("uri", "path", "offset", length).repartition(
        num_partitions if total_bytes else 1
    )


def _root_entry(spark: SparkSession, root: str) -> tuple:
    if not files.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    uri = files.file_uri(spark, root)
    if not files.is_file(spark, root):
        return uri, "", 0, None, "folder", looks_like_stream_output(spark, root)
    name, (filesystem, path) = unquote(uri.rpartition("/")[2]), locate(uri)
    info = filesystem.get_file_info(path)
    return uri, name, info.size, info.mtime_ns, "file", is_hidden(name)


def _list_folders(
    batches: Iterator[pa.RecordBatch], data_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = (
            child
            for folder in batch.to_pylist()
            for child in _list_children(folder, data_only)
        )
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _list_children(folder: dict, data_only: bool) -> Iterator[dict]:
    def make_entry(name: str, kind: str, info: fs.FileInfo) -> dict:
        return {
            "uri": child_uri(folder["uri"], name),
            "path": f"{folder['path']}/{name}".removeprefix("/"),
            "size": info.size or 0,
            "modified": info.mtime_ns,
            "kind": kind,
            "is_hidden": folder["is_hidden"] or is_hidden(name, kind == "folder"),
        }

    filesystem, path = locate(folder["uri"])
    for info in filesystem.get_file_info(fs.FileSelector(path)):
        skip_reason = (
            bookkeeping.classify_metadata_entry(filesystem, info) if data_only else None
        )
        yield make_entry(
            info.base_name, skip_reason or ("file" if info.is_file else "folder"), info
        )
        if skip_reason == "versions" and (
            manifest := bookkeeping.read_latest_manifest(filesystem, info)
        ):
            yield from (
                make_entry(name, "folder", info)
                for name in get_hidden_result_paths(manifest)
            )


def _read_line_blocks(uri: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield the lines that start within a byte range of a file, in blocks of a few megabytes."""
    filesystem, path = locate(uri)
    if re.search(_COMPRESSED, path):
        with filesystem.open_input_stream(path) as stream:
            yield from _align_chunks_to_lines(
                iter(partial(stream.read, CHUNK_BYTES), b"")
            )
        return
    with filesystem.open_input_file(path) as file:
        start, stop = _find_next_line_start(file, start), _find_next_line_start(
            file, stop
        )
        offsets = range(start, stop, CHUNK_BYTES)
        yield from _align_chunks_to_lines(
            file.read_at(min(CHUNK_BYTES, stop - pos), pos) for pos in offsets
        )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for pos in range(offset - 1, file.size(), _PROBE_BYTES):
        # Read one extra byte to check whether a trailing CR is part of a CRLF.
        line_ending = re.search(
            rb"\r\n?|\n", file.read_at(min(_PROBE_BYTES + 1, file.size() - pos), pos)
        )
        if line_ending and line_ending.start() < _PROBE_BYTES:
            return pos + line_ending.end()
    return file.size()


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-chunk a byte stream so that it is split only on line boundaries."""
    buffer = b""
    for chunk in chunks:
        if boundary := max(buffer.rfind(b"\n"), buffer.rfind(b"\r", 0, -1)) + 1:
            yield buffer[:boundary]
        buffer = buffer[boundary:] + chunk
    if buffer:
        yield buffer
