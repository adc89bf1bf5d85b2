"""City table partitioned by country, where each delivery overwrites whole regions."""

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2, substring, when

from placemill.functions.keys import key_part
from placemill.operators.joins import REGION_KEY
from placemill.operators.records import CITY_LAYOUT, parse_records
from placemill.operators.small_tables import (
    skew_safe_join,
    create_local_table,
    checkpoint_and_measure,
)
from placemill.sources.tables import CITY_FIELDS
from placemill.sources.text import read_lines
from placemill.storage.files import join_path, read_parquet
from placemill.storage.publishing import PublishedFolder
from placemill.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

ROW_SCHEMA = f"source string, source_id bigint, {CITY_FIELDS}"
PARTITION_COLUMN = "country_key"


class CountryTable:
    """A Parquet table with Hive-style partitions such as ``country_key=FR``, readable by any tool.

    Each row has its ``source``, its ``source_id`` within that source, and the original city
    columns. Countries and regions are keyed by their upper-cased codes, with null treated as empty.

    Replaced files are removed from the table immediately. Those written by the current run are
    deleted, and those from earlier runs move to the directories listed by ``store.superseded()``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = PublishedFolder(spark, path, keep_versions=1)

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self.store.read(ROW_SCHEMA).drop(PARTITION_COLUMN)

    def load(self, cities_df: DataFrame) -> None:
        """Overwrite the table with the typed city table, using ``row_id`` as ``source_id``."""
        self._publish(_normalize_source_records(cities_df, "cities", "row_id"))

    def deliver(self, delivery_path: str, encoding: str | None = None) -> None:
        """Load raw city files, overwriting all stored rows of the regions they contain.

        Headers and malformed lines are skipped. Other countries' partitions are neither read nor
        written, and the operation is idempotent.
        """
        stored_files = self.store.settled().shown_names()
        with scratch_scope(self.spark):
            lines_df = read_lines(
                self.spark, delivery_path, numbered=True, encoding=encoding
            )
            incoming_df = _normalize_source_records(
                parse_records(lines_df), "delivery", "line_id"
            )
            incoming_df = materialize(incoming_df, "delivery")
            join_keys = {f"_{name}": key_part(name) for name in REGION_KEY}
            regions = checkpoint_and_measure(
                incoming_df.withColumns(join_keys).select(*join_keys).distinct()
            )

            replaced = self._files_of(
                regions.table.select(_partition_value("_country")), stored_files
            )
            paths = [join_path(self.store.root, name) for name in replaced]
            existing_df = read_parquet(self.spark, ROW_SCHEMA, *paths).withColumns(
                join_keys
            )
            unchanged_df = skew_safe_join(
                existing_df, regions, list(join_keys), "anti"
            ).drop(*join_keys)
            self._publish(unchanged_df.union(incoming_df), replaced)

    def _files_of(
        self, partition_values_df: DataFrame, stored_files: list[str]
    ) -> list[str]:
        """Return the stored files that belong to the given country partitions."""
        file_partitions = [
            (name, name.split("/")[0].partition("=")[2]) for name in stored_files
        ]
        file_partitions = create_local_table(
            self.spark, file_partitions, "name string, value string"
        )
        matched_df = file_partitions.join(
            partition_values_df.toDF("value").distinct(), "value", "semi"
        )
        return [row.name for row in matched_df.collect()]

    def _publish(self, df: DataFrame, replaced: Collection[str] | None = None) -> None:
        # Rebalance to write few files per country while still splitting large ones across tasks.
        keyed_df = df.withColumn(PARTITION_COLUMN, _partition_value("country"))
        with self.store.replacement(only=replaced) as version_dir:
            keyed_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            ).parquet(version_dir)
        if superseded_dirs := self.store.superseded():
            log.warning(
                "earlier runs wrote these folders, which can go: %s",
                " ".join(superseded_dirs),
            )


def _normalize_source_records(
    records_df: DataFrame, source: str, id_col: str
) -> DataFrame:
    lineage_cols = lit(source).alias("source"), col(id_col).cast("bigint").alias(
        "source_id"
    )
    return records_df.select(
        *lineage_cols,
        *[col(name).cast(dtype) for name, dtype in CITY_LAYOUT.types.items()],
    )


def _partition_value(country_col: str) -> Column:
    """Return the normalized country code if it is 1-3 letters, otherwise a filesystem-safe hash."""
    code = key_part(country_col)
    hashed_code = concat(lit("x"), substring(sha2(code, 256), 1, 32))
    return when(code.rlike(r"\A[A-Z]{1,3}\z"), code).otherwise(hashed_code)
