"""Persist cluster centres so that a fit can be inspected, reused or resumed."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.parsing import parse_number
from placemill.operators.clustering.iteration import IterationStep
from placemill.storage import files
from placemill.storage.versions import resolve_input_paths


class FitJournal:
    """A checkpoint directory with one small file per completed iteration of a single fit.

    Files are written atomically, so an interrupted write loses only that iteration.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __len__(self) -> int:
        file_names = set(files.list_names(self.spark, self.folder))
        count = 0
        while self._name(count + 1) in file_names:
            count += 1
        return count

    def claim(self, **fit_params) -> None:
        """Record the parameters that identify this fit, raising if the journal belongs to another."""
        path = files.join_path(self.folder, "fit.json")
        if not files.exists(self.spark, path):
            if len(self):
                raise ValueError(
                    f"{self.folder} holds the iterations of an unknown fit"
                )
            files.create_small_file(self.spark, path, json.dumps(fit_params))
        saved_params = json.loads(files.read_small_file(self.spark, path))
        if mismatched := [
            name
            for name, value in fit_params.items()
            if saved_params.get(name) != value
        ]:
            raise ValueError(
                f"{self.folder} belongs to a fit with another {' and '.join(mismatched)}"
            )

    def steps(self) -> list[IterationStep]:
        """Load the saved iterations in order."""
        paths = [self._path(iteration) for iteration in range(1, len(self) + 1)]
        return [
            IterationStep(**json.loads(files.read_small_file(self.spark, path)))
            for path in paths
        ]

    def record(self, steps: Sequence[IterationStep]) -> None:
        """Save any unsaved iterations from ``steps``, the fit's full history so far."""
        num_saved = len(self)
        for iteration, step in enumerate(steps[num_saved:], start=num_saved + 1):
            files.create_small_file(
                self.spark, self._path(iteration), json.dumps(asdict(step))
            )

    def _path(self, iteration: int) -> str:
        return files.join_path(self.folder, self._name(iteration))

    @staticmethod
    def _name(iteration: int) -> str:
        return f"iteration-{iteration:05d}.json"


def save_centers(spark: SparkSession, path: str, centers: Sequence[float]) -> None:
    """Write cluster centres to a text file, one per line."""
    files.create_small_file(spark, path, "".join(f"{center!r}\n" for center in centers))


def load_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read cluster centres from a text file with one number per line."""
    lines = spark.read.text(resolve_input_paths(spark, path))
    return lines.select(parse_number("value").alias("center")).dropna()
