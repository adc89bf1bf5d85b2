"""Jobs that join raw city files to raw region files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from placemill.functions.formatting import join_fields
from placemill.operators.joins import REGION_KEY, enrich_join, lookup_inner, lookup_left
from placemill.operators.records import (
    CITY_LAYOUT,
    REGION_LAYOUT,
    RecordLayout,
    coerce_numeric,
    split_records,
)
from placemill.operators.small_tables import create_local_table
from placemill.operators.statistics import sectioned_stats
from placemill.sources.sinks import sort_for_files, write_delimited, write_lines
from placemill.sources.text import read_lines
from placemill.storage.files import require_absent
from placemill.storage.workspace import materialize

log = logging.getLogger(__name__)

JOIN_TYPES = {"left": lookup_left, "inner": lookup_inner}


@dataclass(frozen=True)
class EnrichedCities:
    """The joined records and the number of rows written."""

    rows: DataFrame
    count: int


def write_region_lookup(
    spark: SparkSession,
    join_type: str,
    cities: str,
    regions: str,
    output: str,
    encoding: str | None = None,
) -> DataFrame:
    """Join cities to their regions and write ``region_name<TAB>city``.

    A ``left`` join keeps cities with no matching region and leaves the region name empty. An
    ``inner`` join drops them and sorts the output by region key.
    """
    if join_type not in JOIN_TYPES:
        raise ValueError(
            f"unknown join kind {join_type!r}; choose from {sorted(JOIN_TYPES)}"
        )
    require_absent(spark, output)
    joined_df = JOIN_TYPES[join_type](
        _read_records(spark, cities, CITY_LAYOUT, encoding).select(*REGION_KEY, "city"),
        _read_records(spark, regions, REGION_LAYOUT, encoding),
        REGION_KEY,
        "region_name",
    )
    output_df = joined_df
    if join_type == "inner":
        # A sort reads its input twice, so materialize it to parse and join the text only once.
        joined_df = materialize(joined_df, "joined")
        output_df = sort_for_files(joined_df, REGION_KEY)
    write_delimited(output_df.select("region_name", "city"), output)
    return joined_df.select("region_name", "city")


def enrich_cities(
    spark: SparkSession,
    cities: str,
    regions: str,
    output: str,
    encoding: str | None = None,
) -> EnrichedCities:
    """Join on case-insensitive keys and write ``(country,region_code,(city,...,region_name))``."""
    require_absent(spark, output)
    cities_df = _read_records(spark, cities, CITY_LAYOUT, encoding)
    return _write_enriched(
        cities_df, _read_records(spark, regions, REGION_LAYOUT, encoding), output
    )


def build_city_report(
    spark: SparkSession,
    cities: str,
    regions: str,
    output: str,
    encoding: str | None = None,
) -> DataFrame:
    """Write the same output as :func:`enrich_cities` and return population statistics.

    The report has three sections: ``summary`` covers cities that have a name, ``decade`` has one
    row per power of ten, and ``joined`` counts the written records. Non-integer populations are
    accepted here.
    """
    require_absent(spark, output)
    cities_df = _read_records(spark, cities, CITY_LAYOUT, encoding)
    regions_df = _read_records(spark, regions, REGION_LAYOUT, encoding)
    joined_count = _write_enriched(cities_df, regions_df, output).count
    # Rescanning the text is cheaper than caching every record on the executors.
    numeric_df = coerce_numeric(cities_df, {"population": "double"})
    stats_df = sectioned_stats(numeric_df, "population", "city")
    count_df = create_local_table(
        spark, [("joined", joined_count)], "section string, n bigint"
    )
    return stats_df.unionByName(count_df, allowMissingColumns=True)


def format_report(report_df: DataFrame) -> str:
    """Format a :func:`build_city_report` result as text.

    The summary comes first, then the counts by ascending power of ten, then the joined row count.
    """
    rows = sorted(report_df.collect(), key=lambda row: row.lower_bound or 0)
    (summary,), decades, (joined,) = (
        [row for row in rows if row.section == section]
        for section in ("summary", "decade", "joined")
    )
    return "\n".join(
        [
            f"max({summary.max_value}), min({summary.min_value}), sum({summary.sum_value}),"
            f" count({summary.n}), mean({summary.mean}), variance({summary.variance})",
            *[f"{row.lower_bound} - {row.n}" for row in decades],
            f"cities with a region: {joined.n}",
        ]
    )


def _write_enriched(
    cities_df: DataFrame, regions_df: DataFrame, output: str
) -> EnrichedCities:
    joined_df = enrich_join(cities_df, regions_df, REGION_KEY)
    key_text = join_fields(REGION_KEY, ",")
    value_text = join_fields(
        [name for name in joined_df.columns if name not in REGION_KEY], ","
    )
    lines_df = joined_df.select(
        concat(lit("("), key_text, lit(",("), value_text, lit("))")).alias("line")
    )
    observation = Observation()
    write_lines(lines_df.observe(observation, F.count("*").alias("n")), output)
    log.info("wrote %d cities with a region to %s", observation.get["n"], output)
    return EnrichedCities(joined_df, observation.get["n"])


def _read_records(
    spark: SparkSession, path: str, layout: RecordLayout, encoding: str | None
) -> DataFrame:
    return split_records(read_lines(spark, path, encoding=encoding), layout).select(
        layout.names
    )
