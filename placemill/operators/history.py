"""Record version history (SCD Type 2), built from a base table and its change feed."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
)

from placemill.functions.times import utc_day
from placemill.functions.validity import is_valid
from placemill.operators.small_tables import (
    skew_safe_join,
    filter_by_keys,
    checkpoint_and_measure,
)
from placemill.storage.workspace import materialize

# Sentinel that sorts before every real timestamp or day.
_MIN_VALID_FROM = -(2**62)
# A record's versions are sorted within time blocks of 2**32 microseconds, about an hour.
_BLOCK_BITS = 32


def to_initial_versions(table: DataFrame) -> DataFrame:
    """Convert a table's rows to initial versions, each valid until the record's first update."""
    null_timestamp = lit(None).cast("timestamp_ltz")
    version_columns = {
        "update_id": lit(None).cast("bigint"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    data_columns = table.drop("row_id", *version_columns).columns
    return table.withColumns(version_columns).select(
        "row_id", *version_columns, *data_columns
    )


def with_validity_periods(versions: DataFrame) -> DataFrame:
    """Deduplicate versions and set ``valid_to`` to the start of each record's next version.

    Among a record's versions with the same ``valid_from``, including null, the one with the highest
    ``update_id`` is kept. Versions are partitioned into roughly hourly blocks, so a frequently
    updated record is spread across tasks.
    """
    payload = struct(*versions.drop("row_id", "valid_from").columns)
    valid_from_micros = coalesce(unix_micros("valid_from"), lit(_MIN_VALID_FROM))
    # Materialize so that computing the markers does not scan and group all versions again.
    deduplicated = materialize(
        versions.groupBy("row_id", "valid_from")
        .agg(max_by(payload, struct("update_id")).alias("last"))
        .select("row_id", "valid_from", "last.*"),
        "counting",
    ).withColumn("_block", shiftright(valid_from_micros, _BLOCK_BITS))
    # End each block with a marker row for the next block's first version, so lead() can see it.
    markers = (
        deduplicated.groupBy("row_id", "_block")
        .agg(F.min("valid_from").alias("valid_from"), lit(True).alias("_is_marker"))
        .withColumn(
            "_block", lag("_block").over(Window.partitionBy("row_id").orderBy("_block"))
        )
        .filter(col("_block").isNotNull())
    )
    block_window = Window.partitionBy("row_id", "_block").orderBy("valid_from")
    return (
        deduplicated.unionByName(markers, allowMissingColumns=True)
        .withColumn("valid_to", lead("valid_from").over(block_window))
        .filter(col("_is_marker").isNull())
        .select(*versions.columns, "valid_to")
    )


def versions_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at ``timestamp``, which is treated as UTC if it has no time zone.

    A validity period includes its start and excludes its end, and a null bound is open-ended. This
    is a plain filter, so it is pushed down to the scan.
    """
    as_of = lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )
    start = col("valid_from")
    end = col("valid_to")
    return versions.filter(
        (start.isNull() | (start <= as_of)) & (end.isNull() | (end > as_of))
    )


def daily_totals(
    table: DataFrame, updates: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Return ``n_rows``, ``nb_pop`` and ``total_pop`` per group ``as_of`` each UTC day with a change.

    No snapshots are built. Each record's latest version of a day is added to the totals on that day
    and subtracted on the day of its next version. Only these deltas are summed and carried forward.
    """
    state = struct(*by, value, "is_deleted")
    day = coalesce(utc_day("changed_at"), lit(_MIN_VALID_FROM)).alias("day")
    latest_per_day = materialize(
        updates.groupBy("row_id", day)
        .agg(max_by(state, struct("changed_at", "update_id")).alias("state"))
        .select("row_id", "day", "state.*"),
        "daily-versions",
    )
    base_rows = table.select(
        "row_id", lit(_MIN_VALID_FROM - 1).alias("day"), *by, value
    )
    affected_rows = filter_by_keys(
        base_rows, checkpoint_and_measure(latest_per_day.select("row_id").distinct())
    )
    versions = (
        latest_per_day.unionByName(affected_rows.withColumn("is_deleted", lit(False)))
        .withColumn(
            "until", lead("day").over(Window.partitionBy("row_id").orderBy("day"))
        )
        .filter(~col("is_deleted"))
    )
    deltas = versions.select(
        *by, value, expr("stack(2, day, 1, until, -1) AS (day, sign)")
    )
    deltas = deltas.filter(col("day") >= _MIN_VALID_FROM).union(
        base_rows.select(*by, value, "day", lit(1))
    )
    return _accumulate_daily_deltas(
        deltas,
        latest_per_day.select("day").filter(col("day") > _MIN_VALID_FROM),
        by,
        value,
    )


def _accumulate_daily_deltas(
    deltas: DataFrame, days: DataFrame, by: Sequence[str], value: str
) -> DataFrame:
    """Compute each group's running totals of ``deltas`` as of every day in ``days``.

    The size of both windows is bounded by the number of calendar days.
    """
    day_index = checkpoint_and_measure(
        days.distinct().withColumn("step", row_number().over(Window.orderBy("day")))
    )
    is_positive = is_valid(value, "positive")
    sign = col("sign")
    metrics = {
        "n_rows": sign,
        "nb_pop": when(is_positive, sign).otherwise(0),
        "total_pop": when(is_positive, sign * col(value)).otherwise(0),
    }
    daily_deltas = deltas.groupBy(*by, "day").agg(
        *[F.sum(x).alias(name) for name, x in metrics.items()]
    )
    cumulative_window = Window.partitionBy(*by).orderBy("day")
    step = coalesce("step", lit(1))
    intervals = skew_safe_join(daily_deltas, day_index, ["day"], "left").select(
        *by,
        *[F.sum(name).over(cumulative_window).alias(name) for name in metrics],
        step.alias("first"),
        coalesce(lead(step).over(cumulative_window) - 1, lit(day_index.rows)).alias(
            "last"
        ),
    )
    non_empty_intervals = intervals.filter(
        (col("n_rows") > 0) & (col("first") <= col("last"))
    )
    daily = non_empty_intervals.withColumn("step", explode(sequence("first", "last")))
    as_of = date_from_unix_date(col("day").cast("int")).alias("as_of")
    return skew_safe_join(daily, day_index, ["step"]).select(as_of, *by, *metrics)
