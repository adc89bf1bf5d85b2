"""Schemas and reader for corpus tables, each a Parquet file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.tables import open_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, widening narrower numeric types such as float."""
    return open_table(spark, table_path(folder, name), SCHEMAS[name])
