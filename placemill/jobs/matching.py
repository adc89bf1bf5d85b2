"""Record linkage between raw city files and the city table."""

from pyspark.sql import DataFrame, SparkSession

from placemill.operators.joins import REGION_KEY
from placemill.operators.matching import link_places
from placemill.operators.membership import split_by_membership
from placemill.operators.records import parse_records
from placemill.operators.small_tables import checkpoint_and_measure
from placemill.sources.sinks import write_lines
from placemill.sources.text import read_lines
from placemill.storage.files import join_path
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import materialize, scratch_scope


def link_records(
    spark: SparkSession,
    cities: str,
    reference_df: DataFrame,
    output: str,
    encoding: str | None = None,
) -> DataFrame:
    """Publish and return ``line_id``, ``row_id``, ``edits`` and ``distance`` for every record.

    For unmatched records, all columns except ``line_id`` are null, and the original lines are
    written to ``output/unmatched``. See :func:`link_places` for the matching rules.
    """
    store = PublishedFolder(spark, output)
    with scratch_scope(spark), store.replacement(main="links") as version_dir:
        records_df = parse_records(
            read_lines(spark, cities, numbered=True, encoding=encoding)
        )
        matches_df = materialize(
            link_places(records_df, reference_df, "line_id", REGION_KEY), "matches"
        )
        links_df = records_df.select("line_id").join(matches_df, "line_id", "left")
        links_df.write.parquet(join_path(version_dir, "links"))
        matched_ids = checkpoint_and_measure(
            matches_df.dropna(subset=["line_id", "row_id"]).select("line_id")
        )
        _, unmatched_df = split_by_membership(
            records_df.select("line_id", "line"), matched_ids
        )
        write_lines(unmatched_df, join_path(version_dir, "unmatched"))
    return store.read(links_df.schema)
