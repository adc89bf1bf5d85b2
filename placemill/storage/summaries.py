"""Small, frequently replaced tables, such as the running results of streaming queries.

Publishing moves files, which breaks in-flight reads. A summary is small enough to store twice: in
the output root for external tools, and as the ``snapshot`` part, which is not moved when later
versions are published.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from placemill.storage.files import join_path, read_parquet
from placemill.storage.publishing import PublishedFolder
from placemill.storage.versions import Version

_SNAPSHOT, _SHOWN = "snapshot", "summary"


class SummaryFolder(PublishedFolder):
    """A published table with snapshot reads that are unaffected by publishing a new version."""

    def read(
        self, schema: StructType | str | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a version (default: current). The result is valid until that version is pruned."""
        version = version or self.current()
        paths = (
            version.paths if version.shown is None else version.part_paths(_SNAPSHOT)
        )
        return read_parquet(self.spark, schema, *paths)

    def replace(self, df: DataFrame, **facts: Any) -> None:
        """Replace the table's contents with ``df``, which is computed only once."""
        with self.replacement(main=_SHOWN, **facts) as folder:
            snapshot_path = join_path(folder, _SNAPSHOT)
            df.write.parquet(snapshot_path)
            read_parquet(self.spark, df.schema, snapshot_path).write.parquet(
                join_path(folder, _SHOWN)
            )
