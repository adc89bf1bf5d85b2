"""Ownership tracking for folders. This is the only module that deletes files.

A run is one Python process. It may delete only the folders that it allocated, along with their
contents. Folder names are random and tracked only in memory, so no argument, setting or stored
file can make it delete anything else.
"""

import uuid

from pyspark.sql import SparkSession

from placemill.storage.files import join_path, locate

_made: set[str] = set()


def allocate_folder(parent: str, label: str) -> str:
    """Return a unique path under ``parent`` that this run may write to and later delete."""
    path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    _made.add(path)
    return path


def get_owned_folders(parent: str) -> set[str]:
    """Return the paths under ``parent`` that :func:`allocate_folder` allocated in this run."""
    prefix = join_path(parent, "")
    return {path for path in _made.copy() if path.startswith(prefix)}


def remove_owned_folder(
    spark: SparkSession, folder: str, may_refill: bool = False
) -> None:
    """Delete a folder owned by this run, and release ownership unless ``may_refill`` is set."""
    if folder not in _made:
        raise PermissionError(f"{folder} was not made by this run")
    fs, hadoop_path = locate(spark, folder)
    fs.delete(hadoop_path, True)
    if not may_refill:
        _made.difference_update({folder, *get_owned_folders(folder)})
