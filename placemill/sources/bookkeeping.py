"""Detect the metadata files and directories that Hadoop, Spark and placemill write alongside data.

Data files can have the same names, so a name match is not enough. An entry counts as metadata only
if it also has the file header or directory layout that its writer produces.
"""

import re
import sys

from pyarrow import fs
from pyspark import cloudpickle

from placemill.storage.manifests import (
    DATA_FOLDER_PATTERN,
    MANIFEST_PREFIX,
    VERSIONS_DIR,
    is_manifest,
)

# Pickle by value so this module runs on executors that don't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STREAM_METADATA_DIR = "_spark_metadata"

_HEAD_BYTES = 256


def classify_metadata_entry(
    filesystem: fs.FileSystem, entry: fs.FileInfo
) -> str | None:
    """Return the metadata type of a file or directory, or None if it is data."""
    name = entry.base_name
    if entry.is_file:
        if re.fullmatch(r"\..*\.crc", name) and _read_head(
            filesystem, entry
        ).startswith(b"crc\0"):
            return "checksum"
        if name == "_SUCCESS" and _is_success_marker(_read_head(filesystem, entry)):
            return "success marker"
    elif name == VERSIONS_DIR and _is_versions_folder(filesystem, entry):
        return "versions"
    elif name == "_temporary" and _is_job_attempts_folder(filesystem, entry):
        return "unfinished job"
    elif name == STREAM_METADATA_DIR and _has_file_with_prefix(
        filesystem, entry, r"[0-9]+(\.compact)?", b"v1"
    ):
        return "commit log"
    elif name == "_checkpoint" and _has_file_with_prefix(
        filesystem, entry, "metadata", b'{"id":"'
    ):
        return "stream checkpoint"
    return None


def read_latest_manifest(
    filesystem: fs.FileSystem, versions_dir: fs.FileInfo
) -> str | None:
    """Return the text of the latest manifest in a versions directory; None if absent or invalid."""
    manifests = [
        entry
        for entry in _list_entries(filesystem, versions_dir)
        if is_manifest(entry.base_name)
    ]
    latest = max(manifests, key=lambda entry: entry.path, default=None)
    if latest is None or not _read_head(filesystem, latest).startswith(MANIFEST_PREFIX):
        return None
    with filesystem.open_input_file(latest.path) as file:
        return file.read().decode()


def _is_success_marker(head: bytes) -> bool:
    """Check for an empty marker or the JSON summary that object store committers write."""
    return (
        not head
        or re.match(rb'\{\s*"name"\s*:\s*"org\.apache\.hadoop\.', head) is not None
    )


def _is_versions_folder(filesystem: fs.FileSystem, folder: fs.FileInfo) -> bool:
    return bool(read_latest_manifest(filesystem, folder)) or _has_only_folders(
        filesystem, folder, DATA_FOLDER_PATTERN
    )


def _is_job_attempts_folder(filesystem: fs.FileSystem, folder: fs.FileInfo) -> bool:
    return _has_only_folders(filesystem, folder, "[0-9]+") and all(
        _has_only_folders(filesystem, attempt, r"_temporary|task_\d+_\d+_[mr]_\d+")
        for attempt in _list_entries(filesystem, folder)
    )


def _has_only_folders(
    filesystem: fs.FileSystem, folder: fs.FileInfo, pattern: str
) -> bool:
    entries = _list_entries(filesystem, folder)
    matches = (
        not entry.is_file and re.fullmatch(pattern, entry.base_name)
        for entry in entries
    )
    return bool(entries) and all(matches)


def _has_file_with_prefix(
    filesystem: fs.FileSystem, folder: fs.FileInfo, pattern: str, prefix: bytes
) -> bool:
    candidates = (
        entry
        for entry in _list_entries(filesystem, folder)
        if re.fullmatch(pattern, entry.base_name)
    )
    return any(_read_head(filesystem, entry).startswith(prefix) for entry in candidates)


def _list_entries(filesystem: fs.FileSystem, folder: fs.FileInfo) -> list[fs.FileInfo]:
    return filesystem.get_file_info(fs.FileSelector(folder.path))


def _read_head(filesystem: fs.FileSystem, entry: fs.FileInfo) -> bytes:
    if not entry.size:
        return b""
    with filesystem.open_input_file(entry.path) as file:
        return file.read(_HEAD_BYTES)
