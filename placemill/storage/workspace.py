"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Whatever cuts lineage is written there, so it outlives any executor.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from placemill.storage.files import file_uri, read_parquet
from placemill.storage.ownership import allocate_folder, remove_owned_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The folder of the innermost scratch scope.
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_setup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a folder given to ``setCheckpointDir`` serves. Only a local session falls
    back to a temporary one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and _is_child(spark, current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="placemill-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique path in the shared scratch folder."""
    return allocate_folder(_scratch_scope.get() or get_scratch_root(spark), label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Cheaper for small results."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as a scratch table and read it back. Cheaper for large results."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, df.schema, path)


class RollingTable:
    """A scratch table for iterative state, whose disk usage doesn't grow with the iterations."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` the next state, then delete the previous one."""
        spark = df.sparkSession
        path = scratch_path(df.sparkSession, self._label)
        df.write.parquet(path)
        if self._path:
            remove_owned_folder(spark, self._path)
        self._path = path
        return read_parquet(spark, df.schema, path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a block. Partitions on a lost executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created in the block.

    DataFrames returned by jobs and operators may read those tables, so use them inside the block.
    """
    scope_path = scratch_path(spark, "scratch")
    token = _scratch_scope.set(scope_path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        remove_owned_folder(spark, scope_path)


@lru_cache(maxsize=8)
def _is_child(spark: SparkSession, path: str, folder: str) -> bool:
    return file_uri(spark, path.rpartition("/")[0]) == file_uri(spark, folder)
