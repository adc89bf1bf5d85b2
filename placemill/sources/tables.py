"""Readers for gazetteer tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from placemill.operators.records import CITY_LAYOUT
from placemill.storage.files import escape_glob, is_file, join_path
from placemill.storage.versions import published_paths, resolve_input_paths

CITY_FIELDS = ", ".join(
    f"{name} {sql_type}" for name, sql_type in CITY_LAYOUT.types.items()
)

SCHEMAS = {
    "cities": f"row_id bigint, {CITY_FIELDS}",
    "city_lines": "line_id bigint, file_name string, line string",
    "city_updates": (
        "update_id bigint, row_id bigint, is_deleted boolean,"
        f" changed_at timestamp_ltz, sent_at timestamp_ltz, {CITY_FIELDS}"
    ),
    "regions": "country string, region_code string, region_name string",
    "region_lines": "line_id bigint, line string",
    "source_files": "file_id bigint, file_path string, file_text string",
    "points": "split_id bigint, seq bigint, x double, y double",
    "centers": "model_name string, center double",
}

# Limit micro-batch size so that little work is lost if a query stops while processing a backlog.
BATCH_BYTES_PER_CORE = 512 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a gazetteer directory."""
    return join_path(folder, f"{name}.parquet")


def open_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Parquet from a user-supplied path, which may be a published output."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*resolve_input_paths(spark, path))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return open_table(spark, table_path(folder, name), SCHEMAS[name])


def read_model(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    """Read the cluster centers of a stored model."""
    return read_table(spark, folder, "centers").filter(col("model_name") == model_name)


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader rate-limited by file count if given, otherwise by bytes."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)


def require_streamable(spark: SparkSession, path: str) -> None:
    """Reject a published output as a stream source, since each version would replay every row."""
    if published_paths(spark, path) is not None:
        raise ValueError(
            f"{path} is replaced as a whole, so it can't be read as a stream"
        )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files arriving in a directory, as a stream."""
    require_streamable(spark, path)
    if is_file(spark, path):
        # The file source requires a directory or glob, so convert the file path to a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{escape_glob(folder)}{slash}{{{escape_glob(name)}}}"
    return stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return stream_parquet(spark, table_path(folder, name), SCHEMAS[name])
