"""Hadoop file system helpers for paths, directory listings and small control files.

Only manifests and cluster center lists are read and written directly. Table I/O goes through Spark.
"""

import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MOVES_PER_THREAD, _MOVING_THREADS = 32, 32


def join_path(folder: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(
    spark: SparkSession, schema: StructType | str | None, *paths: str
) -> DataFrame:
    """Read Parquet from literal paths. With a schema and no paths, return an empty DataFrame."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(escape_glob, paths))


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = _hadoop_path(spark, path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.isFile(hadoop_path)


def has_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in a directory matches a glob pattern."""
    filesystem, hadoop_path = locate(spark, join_path(escape_glob(folder), pattern))
    return bool(filesystem.globStatus(hadoop_path))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"the output {path} exists already")


def file_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
    filesystem, hadoop_path = locate(spark, path)
    return (
        _hadoop_path(spark, filesystem.makeQualified(hadoop_path).toString())
        .toUri()
        .toString()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    _, paths = _extract_paths(spark, filesystem.listStatus(hadoop_path))
    return sorted(path.rpartition("/")[2] for path in paths)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list a directory's files as sorted relative paths; empty if it doesn't exist."""
    filesystem, hadoop_path = locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Listing a file returns the file itself, so descend level by level until the result is stable.
    (level, paths), previous_paths = (
        _extract_paths(spark, filesystem.listStatus(hadoop_path)),
        [],
    )
    depth = paths[0].count("/") if paths else 0
    while paths != previous_paths:
        (level, paths), previous_paths = (
            _extract_paths(spark, filesystem.listStatus(level)),
            paths,
        )
    return sorted(path.split("/", depth)[-1] for path in paths)


def is_hidden_path(path: str) -> bool:
    """Return whether a relative path starts with ``_`` or ``.``, which table readers skip."""
    return path.startswith(("_", "."))


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map the name of each file directly in a directory to its size; empty if it doesn't exist."""
    filesystem, hadoop_path = locate(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return {status.getPath().getName(): status.getLen() for status in statuses}


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 control file into a string."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def starts_with(spark: SparkSession, path: str, lead: bytes) -> bool:
    """Return whether a file's content starts with the given bytes."""
    filesystem, hadoop_path = locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(lead))) == lead
    finally:
        stream.close()


def create_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a control file, failing if it already exists.

    The content is written to a hidden temporary file and then renamed, so an interrupted write
    leaves only a file that readers ignore.
    """
    folder, _, name = path.rpartition("/")
    filesystem, final_path = locate(spark, path)
    temp_path = _hadoop_path(
        spark, join_path(folder or ".", f".{name}.{uuid.uuid4().hex}.draft")
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(final_path) or not filesystem.rename(temp_path, final_path):
        raise FileExistsError(f"{path} exists already")


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename files or directories within one file system, skipping sources that no longer exist.

    Large batches are moved concurrently because object stores implement each rename as a copy.
    """
    if not targets:
        return
    filesystem, _ = locate(spark, next(iter(targets)))

    def move_batch(pairs: list[tuple[str, str]]) -> None:
        for folder in {target.rpartition("/")[0] for _, target in pairs}:
            if not filesystem.exists(hadoop_path := _hadoop_path(spark, folder)):
                filesystem.mkdirs(hadoop_path)
        for source, target in pairs:
            hadoop_path = _hadoop_path(spark, source)
            if filesystem.exists(hadoop_path) and not filesystem.rename(
                hadoop_path, _hadoop_path(spark, target)
            ):
                raise OSError(f"could not move {source} to {target}")

    pairs = list(targets.items())
    num_threads = min(len(targets) // _MOVES_PER_THREAD, _MOVING_THREADS)
    if num_threads < 2:
        move_batch(pairs)
        return
    with ThreadPoolExecutor(num_threads) as pool:
        list(pool.map(move_batch, [pairs[i::num_threads] for i in range(num_threads)]))


def _extract_paths(spark: SparkSession, statuses) -> tuple[object, list[str]]:
    """Convert file statuses to Hadoop paths and strings in three Py4J calls, whatever the count."""
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined = (
        _java_class(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return paths, joined.split("\0") if joined else []


def _hadoop_path(spark: SparkSession, path: str):
    return _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)


@lru_cache(maxsize=8)
def _java_class(jvm, name: str):
    return getattr(jvm, name)
