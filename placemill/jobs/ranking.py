"""The most populous cities of raw files."""

from pyspark.sql import DataFrame, SparkSession

from placemill.functions.formatting import join_fields
from placemill.operators.records import parse_records
from placemill.operators.topk import MAX_HEAP_ROWS, ranked_top_k
from placemill.sources.sinks import sort_for_files, write_lines, write_report
from placemill.sources.text import read_lines
from placemill.storage.files import require_absent
from placemill.storage.workspace import checkpoint


def write_top_cities(
    spark: SparkSession, cities: str, output: str, k: int, encoding: str | None = None
) -> DataFrame:
    """Write ``rank<TAB>city population`` for the ``k`` largest distinct pairs; none for k <= 0."""
    if not isinstance(k, int):
        raise ValueError(f"k must be a whole number, not {k!r}")
    require_absent(spark, output)
    records_df = parse_records(read_lines(spark, cities, encoding=encoding))
    top_df = checkpoint(ranked_top_k(records_df, "population", "city", k))
    line = join_fields(top_df.columns, ["\t", " "])
    if k > MAX_HEAP_ROWS:
        write_lines(sort_for_files(top_df, ["rank"]).select(line.alias("line")), output)
    else:
        write_report(top_df, line, "rank", output)
    return top_df
