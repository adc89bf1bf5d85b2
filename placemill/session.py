"""SparkSession setup with default configuration for placemill jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before the application starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up unreferenced checkpoints so they don't accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Applied only when neither the cluster nor the caller has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow one sketch per country before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results don't depend on these settings; any session works."""
    builder = SparkSession.builder.appName("placemill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in _SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
