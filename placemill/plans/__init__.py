"""Named queries over a gazetteer folder.

Every public function in this package's modules takes ``(spark, folder)`` and returns a DataFrame.
Queries that run a job or a stream execute it to completion and write to the shared scratch folder;
use ``placemill.jobs`` or ``placemill.streaming`` to choose the output path.

Each module has a companion ``<module>_sql`` with the equivalent DuckDB SQL, stored under the
query's name in upper case. The tests validate each query against this reference SQL.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "cleaning",
    "files",
    "layout",
    "histograms",
    "statistics",
    "ranking",
    "regions",
    "revisions",
    "spatial",
    "clustering",
    "estimates",
    "streams",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
