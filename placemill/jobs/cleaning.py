"""Jobs for cleaning and loading raw city files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from placemill.functions.aggregates import quality_metrics
from placemill.functions.formatting import join_fields
from placemill.operators.cleaning import clean_records
from placemill.operators.quality import find_rejected_lines
from placemill.operators.records import (
    coerce_numeric,
    format_lines,
    parse_records,
    split_records,
)
from placemill.sources.sinks import sort_for_files, write_lines
from placemill.sources.text import read_lines
from placemill.storage.files import join_path, read_parquet, require_absent
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedCities:
    """Cleaned rows, plus ``nb_cities``, ``nb_pop`` and ``total_pop`` over all input records."""

    rows: DataFrame
    counters: dict[str, int]


@dataclass(frozen=True)
class LoadedCities:
    """The typed table and the quarantined lines, both read back from ``folder``."""

    table: DataFrame
    quarantine: DataFrame
    folder: str


def clean_cities(
    spark: SparkSession, cities: str, output: str, encoding: str | None = None
) -> CleanedCities:
    """Write the populated places as ``city,latitude,longitude<TAB>population``, sorted as text.

    Names and coordinates are passed through unchanged and are not validated.
    """
    require_absent(spark, output)
    key_cols = ["city", "latitude", "longitude"]
    observation = Observation()
    lines = read_lines(spark, cities, encoding=encoding)
    records = coerce_numeric(split_records(lines), {"population": "bigint"})
    observed_df = records.observe(observation, *quality_metrics("city", "population"))
    # Sorting scans its input twice, so materialize it to parse the text and collect metrics once.
    cleaned_df = materialize(
        clean_records(observed_df, key_cols, "population"), "cleaned"
    )
    keyed = cleaned_df.select(join_fields(key_cols, ",").alias("place"), "population")
    write_lines(
        format_lines(sort_for_files(keyed, keyed.columns), keyed.columns, "\t"), output
    )
    log.info("cleaned %s: %s", cities, observation.get)
    return CleanedCities(cleaned_df, observation.get)


def load_city_table(
    spark: SparkSession, cities: str, output: str, encoding: str | None = None
) -> LoadedCities:
    """Load city files into the typed table ``cities`` and write rejected lines to ``quarantine``.

    A rerun replaces both tables atomically. Read them from ``output`` and ``output/quarantine``.
    """
    lines = read_lines(spark, cities, numbered=True, encoding=encoding)
    tables = {
        "cities": parse_records(lines).drop("file_name", "line"),
        "quarantine": find_rejected_lines(lines),
    }
    store = PublishedFolder(spark, output)
    with store.replacement(main="cities") as folder:
        for name, df in tables.items():
            df.write.parquet(join_path(folder, name))
    quarantine = read_parquet(
        spark, tables["quarantine"].schema, join_path(folder, "quarantine")
    )
    return LoadedCities(store.read(tables["cities"].schema), quarantine, folder)
