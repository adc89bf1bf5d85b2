"""Compacted table of all lines in a directory tree, synced incrementally as the tree changes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from placemill.operators.small_tables import (
    MeasuredTable,
    skew_safe_join,
    filter_by_keys,
    checkpoint_and_measure,
)
from placemill.sources.text import number_file_lines
from placemill.sources.trees import list_tree
from placemill.storage import files
from placemill.storage.files import join_path, read_parquet
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import materialize, scratch_scope

LINES_SCHEMA = "path string, line_no bigint, line string, loaded_in int"
CHANGES_SCHEMA = "path string, change string"
# Approximate input size per output file, counting new text and rewritten data files.
TARGET_FILE_BYTES = 512 << 20

_INDEX_SCHEMA = "path string, size bigint, modified bigint"
# Data files smaller than this fraction of ``file_bytes`` are compacted during the next write.
_SMALL_FILE_FRACTION = 1 / 16


class TreeMirror:
    """A table of ``path``, 1-based ``line_no``, ``line`` and ``loaded_in`` (the update number).

    An update lists the tree and reads only the files with a new size or modification time,
    regardless of their names. It rewrites only the data files that are small or contain stale
    lines. The table and its file index are published together, so an interrupted update is safe
    to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_bytes: int = TARGET_FILE_BYTES,
        keep_versions: int | None = None,
    ):
        self.spark, self.file_bytes = spark, file_bytes
        self.store = PublishedFolder(spark, path, keep_versions)

    def read(self) -> DataFrame:
        """Return the stored lines."""
        return self.store.read(LINES_SCHEMA)

    def update(
        self, input_dir: str, encoding: str | None = None, by_content: bool = False
    ) -> DataFrame:
        """Sync the table with ``input_dir`` and return the ``path`` of each changed file.

        The ``change`` column is ``added``, ``rewritten`` or ``removed``. The latest non-empty
        change report is retained in the ``changes`` part of the store.

        A copy that preserves timestamps can overwrite a file undetected. With ``by_content``,
        files that appear unchanged are therefore also read and compared with their stored lines.
        """
        table_uri, input_uri = (
            files.file_uri(self.spark, path) + "/"
            for path in (self.store.root, input_dir)
        )
        if table_uri.startswith(input_uri):
            raise ValueError(
                f"the table {self.store.root} must lie outside the tree {input_dir}"
            )
        previous_version = self.store.settled()
        index_df = read_parquet(
            self.spark, _INDEX_SCHEMA, *previous_version.part_paths("files")
        )
        listing_df = list_tree(self.spark, [input_dir]).files
        with scratch_scope(self.spark):
            changes_df = materialize(
                _detect_file_changes(index_df, listing_df), "changes"
            )
            if by_content and previous_version.number:
                unchanged_files_df = listing_df.join(changes_df, "path", "anti")
                changes_df = changes_df.union(
                    materialize(self._differing(unchanged_files_df, encoding), "unseen")
                )
            num_changes, new_bytes = changes_df.agg(
                count("*"), zeroifnull(F.sum("size"))
            ).first()
            if previous_version.number and not num_changes:
                return read_parquet(self.spark, CHANGES_SCHEMA)

            stale_paths = checkpoint_and_measure(
                changes_df.filter("change != 'added'").select("path")
            )
            replaced = self._files_to_rewrite(
                previous_version.shown_names(), stale_paths
            )
            retained_df = skew_safe_join(
                self._read_files(replaced), stale_paths, ["path"], "anti"
            )
            incoming_df = number_file_lines(
                changes_df.filter("change != 'removed'"), encoding
            )
            lines_df = retained_df.union(
                incoming_df.withColumn("loaded_in", lit(previous_version.number + 1))
            )
            num_files = 1 + (new_bytes + sum(replaced.values())) // self.file_bytes
            with self.store.replacement(only=replaced, main="lines") as version_dir:
                _repartition_lines(lines_df, num_files).write.parquet(
                    join_path(version_dir, "lines")
                )
                listing_df.select(index_df.columns).write.parquet(
                    join_path(version_dir, "files")
                )
                changes_df.select("path", "change").write.parquet(
                    join_path(version_dir, "changes")
                )
        return read_parquet(
            self.spark, CHANGES_SCHEMA, join_path(version_dir, "changes")
        )

    def _differing(self, listing_df: DataFrame, encoding: str | None) -> DataFrame:
        """Return the listed files whose content differs from their stored lines.

        The schema matches :func:`_detect_file_changes`. Hashes of lines present on both sides
        cancel out under XOR, so no stored lines are shuffled.
        """
        candidates_df = listing_df.select(
            "path", lit("rewritten").alias("change"), "uri", "size"
        )
        lines_df = (
            self.read()
            .drop("loaded_in")
            .union(number_file_lines(candidates_df, encoding))
        )
        hash_diffs_df = lines_df.groupBy("path").agg(
            bit_xor(xxhash64("line_no", "line")).alias("rest")
        )
        return candidates_df.join(hash_diffs_df.filter("rest != 0"), "path", "semi")

    def _files_to_rewrite(
        self, file_names: list[str], stale_paths: MeasuredTable
    ) -> dict[str, int]:
        """Return the size, by name, of each data file that is small or contains stale lines."""
        stale_files = set()
        if stale_paths.rows:
            paths_df = self._read_files(file_names).select(
                "path", "_metadata.file_name"
            )
            stale_files_df = (
                filter_by_keys(paths_df, stale_paths).select("file_name").distinct()
            )
            stale_files = {name for (name,) in stale_files_df.collect()}
        sizes = files.get_file_sizes(self.spark, self.store.root)
        min_bytes = _SMALL_FILE_FRACTION * self.file_bytes
        return {
            name: sizes[name]
            for name in file_names
            if name in stale_files or sizes[name] < min_bytes
        }

    def _read_files(self, file_names: Iterable[str]) -> DataFrame:
        paths = [join_path(self.store.root, name) for name in file_names]
        return read_parquet(self.spark, LINES_SCHEMA, *paths)


def _detect_file_changes(index_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return ``path``, ``change`` and the current ``uri`` and ``size`` of each changed file."""
    file_state = struct("size", "modified")
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("rewritten")
    )
    return (
        listing_df.withColumn("new", file_state)
        .join(index_df.select("path", file_state.alias("old")), "path", "full")
        .filter(~old.eqNullSafe(new))
        .select("path", change_type.alias("change"), "uri", "size")
    )


def _repartition_lines(lines_df: DataFrame, num_files: int) -> DataFrame:
    """Repartition by source file, splitting large files into chunks of about a million lines."""
    chunk_id = shiftright("line_no", 20)
    return lines_df.repartition(num_files, "path", chunk_id).sortWithinPartitions(
        "path", "line_no"
    )
