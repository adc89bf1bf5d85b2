"""Versioned outputs that a later run can replace atomically.

Overwriting a folder in place destroys the old result before the new one exists. Instead, each
result is written to a new subfolder and becomes current when a small manifest is committed::

    output/_versions/
      0000000002.json                {"folders": ["_versions/data-9f2c..."], "facts": {...}}
      data-41d7.../                  superseded
      data-9f2c.../part-00000...     current

Every reader in this library passes its input through :func:`resolve_input_paths`, so the output
path resolves to its current result. External readers skip ``_versions``, so they never mix versions
or see partial output from an interrupted run; :mod:`placemill.storage.publishing` exposes results
to them too. A single writer at a time is assumed, and all manifests must be retained.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placemill.storage import files, ownership
from placemill.storage.manifests import (
    DATA_FOLDER_PATTERN,
    MANIFEST_PREFIX,
    VERSIONS_DIR,
    manifest_name,
)

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Version:
    """A committed version: its data folders and its commit metadata (``facts``).

    If its files are published to the output root, ``shown`` lists them by original staging folder.
    """

    number: int
    paths: Sequence[str]
    facts: Mapping[str, Any]
    shown: Mapping[str, Sequence[str]] | None = None

    def part_paths(self, part: str | None = None) -> list[str]:
        """Return the paths that a part was written to (default: the part in ``facts["main"]``)."""
        part = part or self.facts.get("main")
        return [files.join_path(path, part) if part else path for path in self.paths]

    def shown_names(self) -> list[str]:
        """Return the sorted paths of the published files, relative to the output root."""
        return sorted(name for names in (self.shown or {}).values() for name in names)


class VersionedFolder:
    """A folder whose contents are defined by its latest manifest."""

    def __init__(self, spark: SparkSession, root: str):
        if files.is_file(spark, root):
            raise NotADirectoryError(f"the output {root} is a file")
        self.spark = spark
        self.root = root
        # Manifests are immutable, so they are safe to cache.
        self._version = lru_cache(maxsize=16)(self._read_version)

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        return self._version(self._newest_number())

    def current_path(self) -> str:
        """Return the folder added by the latest version."""
        return self._published().paths[-1]

    def result_paths(self, part: str | None = None) -> list[str]:
        """Return the paths of a part in the latest version (default: the main part).

        Published files are listed individually while they are still being moved, or if the output
        root also contains other files.
        """
        version = self._published()
        folders = version.part_paths(part)
        if version.shown is None or folders != version.part_paths():
            return folders
        names = [
            name for name in version.shown_names() if not files.is_hidden_path(name)
        ]
        is_moving = files.exists(
            self.spark, files.join_path(folders[0], SUCCESS_MARKER)
        )
        if not is_moving and self._visible_names() <= {
            name.split("/")[0] for name in names
        }:
            return [self.root]
        staged = set(files.list_files(self.spark, folders[0]))
        return [
            files.join_path(folders[0] if n in staged else self.root, n) for n in names
        ]

    def read(
        self, schema: StructType | str | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the Parquet table of a version (default: current).

        If a schema is given and nothing has been published, return an empty DataFrame.
        """
        version = version or self.current()
        paths = version.paths if version.shown is None else self.result_paths()
        return files.read_parquet(self.spark, schema, *paths)

    def new_path(self) -> str:
        """Allocate a staging folder, which is invisible to readers until it is committed."""
        return ownership.allocate_folder(
            files.join_path(self.root, VERSIONS_DIR), "data"
        )

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as Parquet to a :meth:`new_path`, and return that path."""
        path = self.new_path()
        df.write.parquet(path)
        return path

    def commit(
        self,
        after: Version,
        paths: Sequence[str],
        shown: Mapping[str, Sequence[str]] | None = None,
        **facts: Any,
    ) -> None:
        """Commit ``paths`` as the version following ``after``. Fails if that version exists."""
        prefix = files.join_path(self.root, "")
        manifest = {
            "folders": [path.removeprefix(prefix) for path in paths],
            "facts": facts,
        }
        if shown is not None:
            manifest["shown"] = {
                path.removeprefix(prefix): shown[path] for path in shown
            }
        files.create_small_file(
            self.spark, self._manifest(after.number + 1), json.dumps(manifest)
        )

    @contextmanager
    def replacement(self, **facts: Any) -> Iterator[str]:
        """Yield a staging folder, and commit it as a full replacement if the block succeeds."""
        previous, path = self.current(), self.new_path()
        yield path
        self.commit(previous, [path], **facts)

    def replace(self, df: DataFrame, **facts: Any) -> None:
        """Replace the table's contents with ``df``."""
        with self.replacement(**facts) as folder:
            df.write.parquet(folder)

    def superseded(self) -> list[str]:
        """Return the data folders that the current version doesn't use."""
        versions_dir = files.join_path(self.root, VERSIONS_DIR)
        names = files.list_names(self.spark, versions_dir)
        paths = {
            files.join_path(versions_dir, name)
            for name in names
            if name.startswith("data-")
        }
        return sorted(paths - set(self.current().paths))

    def prune_own(self, keep_versions: int) -> None:
        """Delete this run's folders that none of the last ``keep_versions`` versions needs.

        Folders from other runs are kept; :meth:`superseded` lists them for external cleanup.
        """
        current = self.current()
        expired = ownership.get_owned_folders(
            files.join_path(self.root, VERSIONS_DIR)
        ) - set(current.paths)
        for number in range(max(current.number - keep_versions, 0) + 1, current.number):
            retained = self._version(number)
            expired -= {*retained.paths, *(retained.shown or ())}
        for folder in expired:
            ownership.remove_owned_folder(
                self.spark, folder, may_refill=folder in (current.shown or ())
            )

    def _published(self) -> Version:
        version = self.current()
        if not version.paths:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return version

    def _visible_names(self) -> set[str]:
        names = files.list_names(self.spark, self.root)
        return {name for name in names if not files.is_hidden_path(name)}

    def _read_version(self, number: int) -> Version:
        if number == 0:
            return Version(0, [], {})
        manifest = json.loads(files.read_small_file(self.spark, self._manifest(number)))
        paths = [files.join_path(self.root, name) for name in manifest["folders"]]
        if shown := manifest.get("shown"):
            shown = {
                files.join_path(self.root, folder): names
                for folder, names in shown.items()
            }
        return Version(number, paths, manifest["facts"], shown)

    def _manifest(self, number: int) -> str:
        return files.join_path(self.root, manifest_name(number))

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. With no gaps, no listing is needed."""
        number, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number


def published_paths(spark: SparkSession, path: str) -> list[str] | None:
    """Return the current paths of a published ``output`` or ``output/part``, otherwise None."""
    if files.is_file(spark, path):
        return None
    if _is_versioned_output(spark, path):
        return VersionedFolder(spark, path).result_paths()
    output, _, part = path.rstrip("/").rpartition("/")
    if not files.exists(spark, path) and _is_versioned_output(spark, output):
        return VersionedFolder(spark, output).result_paths(part)
    return None


def resolve_input_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths for Spark to read: the input's :func:`published_paths`, or else ``path``."""
    published = published_paths(spark, path)
    return [path] if published is None else list(map(files.escape_glob, published))


def _is_versioned_output(spark: SparkSession, path: str) -> bool:
    """Check whether a folder has a valid manifest or an uncommitted first version."""
    first_manifest = files.join_path(path, manifest_name(1))
    if files.is_file(spark, first_manifest):
        return files.starts_with(spark, first_manifest, MANIFEST_PREFIX)
    versions_dir = files.join_path(path, VERSIONS_DIR)
    return files.exists(spark, versions_dir) and files.has_match(
        spark, versions_dir, DATA_FOLDER_PATTERN
    )
