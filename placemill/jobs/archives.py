"""Archive a directory tree into a few large files and restore it byte for byte.

An archive is a published Parquet table of ``path``, ``offset`` and ``content``, with one row per
file chunk of a few megabytes. All listing, reading and writing runs on executors, and files are
processed in chunks rather than loaded fully into memory.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, bool_or, col, count, sha2, split, when
from pyspark.sql.pandas.types import from_arrow_schema

from placemill.sources.tables import open_table
from placemill.sources.trees import (
    CHUNK_BYTES,
    child_uri,
    list_tree,
    locate,
    read_chunks,
)
from placemill.storage.files import file_uri, require_absent
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import checkpoint

ARCHIVE_SCHEMA = "path string, offset bigint, content binary"
_RESTORED_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "sha256": pa.string()}
)


def archive_tree(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    num_files: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Archive directories or files into at most ``num_files`` files, replacing any prior archive.

    No files are excluded by name. Each file is stored under its path relative to the source
    directory, or under its base name if it was passed directly. Duplicate paths raise
    ``ValueError``.
    """
    listing = list_tree(spark, paths).files
    if len(paths) > 1 and (
        duplicate := listing.groupBy("path").count().where("count > 1").first()
    ):
        raise ValueError(f"several files would be archived as {duplicate.path}")
    chunks = read_chunks(listing, chunk_bytes).repartition(num_files)
    PublishedFolder(spark, output).replace(chunks, chunk_bytes=chunk_bytes)


def compare_archive(
    spark: SparkSession, archive: str, paths: Sequence[str]
) -> DataFrame:
    """Return the ``path`` and ``change`` of each file that differs between archive and sources.

    ``change`` is ``added``, ``rewritten`` or ``removed``, relative to the archive. An empty result
    means an exact match. Both sides are read in full, but only a digest per chunk is shuffled.
    """
    archive_df = open_table(spark, archive, ARCHIVE_SCHEMA)
    chunk_bytes = (
        PublishedFolder(spark, archive).current().facts.get("chunk_bytes", CHUNK_BYTES)
    )
    source_df = read_chunks(list_tree(spark, paths).files, chunk_bytes)
    keys = ["path", "offset"]
    digest = sha2("content", 256)
    old = col("old")
    new = col("new")
    change_type = (
        when(count(old) == 0, "added")
        .when(count(new) == 0, "removed")
        .when(bool_or(~old.eqNullSafe(new)), "rewritten")
    )
    return (
        archive_df.select(*keys, digest.alias("old"))
        .join(source_df.select(*keys, digest.alias("new")), keys, "full")
        .groupBy("path")
        .agg(change_type.alias("change"))
        .where(col("change").isNotNull())
    )


def restore_tree(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Extract into a new directory and return each file's ``path``, ``n_bytes`` and ``sha256``."""
    require_absent(spark, output)
    root = file_uri(spark, output)
    chunks = open_table(spark, archive, ARCHIVE_SCHEMA)
    if (
        unsafe := chunks.select("path")
        .where(array_contains(split("path", "/"), ".."))
        .first()
    ):
        raise ValueError(f"{unsafe.path} would be restored outside {output}")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_chunks in groupby(rows, itemgetter("path")):
            (fs, dest_path), digest, size = (
                locate(child_uri(root, path)),
                hashlib.sha256(),
                0,
            )
            fs.create_dir(dest_path.rpartition("/")[0])
            with fs.open_output_stream(dest_path, compression=None) as file:
                for chunk in file_chunks:
                    size += file.write(chunk["content"])
                    digest.update(chunk["content"])
            yield pa.record_batch(
                [[path], [size], [digest.hexdigest()]], _RESTORED_SCHEMA
            )

    sorted_df = chunks.repartition("path").sortWithinPartitions("path", "offset")
    return checkpoint(
        sorted_df.mapInArrow(write_files, from_arrow_schema(_RESTORED_SCHEMA))
    )
