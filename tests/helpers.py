"""Test helpers for inspecting results, output files and query plans."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from placemill.storage import ownership


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    return sort_nulls_first(map(tuple, df.collect()))


def sort_nulls_first(records) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def part_files(directory) -> list[Path]:
    """List the part files in an output directory, sorted by name."""
    return sorted(Path(directory).glob("part-*"))


def read_output_lines(directory) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    text = b"".join(path.read_bytes() for path in part_files(directory)).decode()
    assert text == "" or text.endswith("\n")
    return text.split("\n")[:-1]


def write_text(path: Path, text: str) -> str:
    """Write a text file without translating line endings, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def get_file_mtimes(directory, pattern: str = "*") -> dict[str, int]:
    """Recursively map the relative path of each matching file to its modification time."""
    paths = (path for path in Path(directory).rglob(pattern) if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


@contextmanager
def another_run() -> Iterator[None]:
    """Treat output written inside the block as owned by another process."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ownership, "_made", set())
        yield


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the DataFrame."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written, checkpointed or collected in the block."""
    plans = []
    with _before_each_step(lambda df: plans.append(get_physical_plan(df))):
        yield plans


@contextmanager
def counted_shuffles(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's shuffle write metrics, ``rows`` and ``bytes``, populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        sid
        for job_id in job_ids
        for sid in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


@contextmanager
def executors_lost(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all shuffle output and cached blocks before each action."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def drop_executor_state(_):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)

    with _before_each_step(drop_executor_state):
        yield


@contextmanager
def _before_each_step(call: Callable[[DataFrame], None]) -> Iterator[None]:
    def with_hook(action):
        def wrapper(target, *args, **kwargs):
            call(target if isinstance(target, DataFrame) else target._df)
            return action(target, *args, **kwargs)

        return wrapper

    actions = {
        DataFrame: "checkpoint collect toArrow",
        DataFrameWriter: "csv parquet text",
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for method_name in method_names.split():
                patch.setattr(cls, method_name, with_hook(getattr(cls, method_name)))
        yield
