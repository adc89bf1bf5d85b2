"""Versioned results that external tools can read directly from the output path.

::

    output/
      part-00000-9f2c...             the current result
      _SUCCESS
      _versions/                     manifests, other parts, and replaced files

A result is written to a staging folder and committed by its manifest. Only then are the replaced
files moved back to their original staging folder, and the new files promoted to the output root.
``_SUCCESS`` is removed first and restored last, so external tools can tell when the output is
complete. This library's readers use the manifest, so they always see a complete result. If a run
is interrupted, the next run finishes the move.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from placemill.storage import files
from placemill.storage.files import join_path
from placemill.storage.versions import SUCCESS_MARKER, Version, VersionedFolder


class PublishedFolder(VersionedFolder):
    """A versioned output whose main part is stored directly in the output root.

    If ``keep_versions`` is set, :meth:`prune_own` runs after each result is published.
    """

    def __init__(
        self, spark: SparkSession, root: str, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError(f"at least 1 version must be kept, not {keep_versions}")
        super().__init__(spark, root)
        self.keep_versions = keep_versions

    def settled(self) -> Version:
        """Complete any pending file moves and return the current version."""
        version = self.current()
        if version.shown is None:
            return version
        (staging_path,) = version.part_paths()
        if files.exists(self.spark, join_path(staging_path, SUCCESS_MARKER)):
            self._set_aside(
                self._version(version.number - 1), set(version.shown_names())
            )
            self._bring_up(staging_path)
        return version

    @contextmanager
    def replacement(
        self, only: Collection[str] | None = None, **facts: Any
    ) -> Iterator[str]:
        """Yield a staging folder, and publish its contents if the block succeeds.

        Replaces all published files, or just those in ``only`` (paths relative to the output root).
        """
        previous = self.settled()
        if previous.shown is None and self._visible_names():
            raise FileExistsError(
                f"the output {self.root} holds files that were not published"
            )
        folder = self.new_path()
        yield folder

        (staging_path,) = Version(0, [folder], facts).part_paths()
        if not files.exists(self.spark, join_path(staging_path, SUCCESS_MARKER)):
            files.create_small_file(
                self.spark, join_path(staging_path, SUCCESS_MARKER), ""
            )
        added = self._data_files(staging_path)
        if conflicts := set(added) & set(previous.shown_names()):
            raise FileExistsError(
                f"a new result needs new file names, unlike {min(conflicts)}"
            )
        replaced = set(previous.shown_names() if only is None else only)
        shown = {
            path: sorted(set(names) - replaced)
            for path, names in (previous.shown or {}).items()
        }
        shown = {
            path: names for path, names in (shown | {folder: added}).items() if names
        }
        self.commit(previous, [folder], shown, **facts)
        self.settled()
        if self.keep_versions:
            self.prune_own(self.keep_versions)

    def _set_aside(self, previous: Version, retained_names: set[str]) -> None:
        if previous.shown is None:
            return
        self._move([SUCCESS_MARKER], self.root, previous.paths[0])
        moves = {
            join_path(self.root, name): join_path(folder, name.replace("/", "-"))
            for folder, names in previous.shown.items()
            for name in names
            if name not in retained_names
        }
        files.move_files(self.spark, moves)

    def _bring_up(self, staging_path: str) -> None:
        """Promote the remaining staged files to the output root, moving new subfolders whole."""
        existing = set(files.list_names(self.spark, self.root))
        staged = self._data_files(staging_path)
        to_move = {
            name if (top_level := name.split("/")[0]) in existing else top_level
            for name in staged
        }
        self._move(sorted(to_move), staging_path, self.root)
        self._move([SUCCESS_MARKER], staging_path, self.root)

    def _data_files(self, folder: str) -> list[str]:
        return [
            name
            for name in files.list_files(self.spark, folder)
            if not name.endswith(SUCCESS_MARKER)
        ]

    def _move(self, names: list[str], source: str, target: str) -> None:
        moves = {join_path(source, name): join_path(target, name) for name in names}
        files.move_files(self.spark, moves)
