"""Apply a change data capture (CDC) feed of revisions to a table.

A revision has a unique ``update_id``, the ``row_id`` of its record, ``changed_at``, ``is_deleted``
and the full new record. The latest revision of a record is chosen by ``changed_at``, with null as
earliest, then by highest ``update_id``. Out-of-order and duplicate revisions don't affect results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from placemill.functions.aggregates import sum_or_zero
from placemill.functions.buckets import integer_log10
from placemill.functions.validity import is_valid
from placemill.operators.small_tables import (
    broadcast_if_small,
    filter_by_keys,
    checkpoint_and_measure,
)
from placemill.storage.workspace import checkpoint

REVISION_COLUMNS = ["row_id", "update_id", "changed_at", "is_deleted"]


def get_latest_revisions(updates_df: DataFrame) -> DataFrame:
    """Return the latest revision of each record, including deletes.

    Uses an aggregation rather than a window, so revisions are deduplicated before the shuffle.
    """
    payload = struct(*[name for name in updates_df.columns if name != "row_id"])
    latest_payload = max_by(payload, struct("changed_at", "update_id")).alias("winner")
    latest_df = (
        updates_df.groupBy("row_id").agg(latest_payload).select("row_id", "winner.*")
    )
    return latest_df.select(updates_df.columns)


def apply_revisions(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert or delete each record by its latest revision, recording the ``update_id`` applied.

    A revision always overrides the target. Other rows keep their ``update_id``, or get null. The
    feed is read once, and the target is only shuffled if the feed has too many ids to broadcast.
    """
    if "update_id" not in target_df.columns:
        target_df = target_df.withColumn("update_id", lit(None).cast("bigint"))
    revisions_df = updates_df.select(
        *dict.fromkeys(REVISION_COLUMNS + target_df.columns)
    )
    latest_df = checkpoint(get_latest_revisions(revisions_df))
    unchanged_df = target_df.join(
        broadcast_if_small(latest_df.select("row_id")), "row_id", "anti"
    )
    return unchanged_df.unionByName(
        latest_df.filter(~col("is_deleted")).select(target_df.columns)
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str = "row_id") -> DataFrame:
    """Return the rows that differ between two tables with the same columns and a unique ``key``.

    Each row has its ``change`` (``added``, ``deleted`` or ``revised``), the ``changed_columns`` if
    it was revised, and its new values. Values compare exactly, but null equals null, NaN equals
    NaN, and -0 equals 0. Each table is shuffled once, on a unique key, so there is no skew.
    """
    value_cols = old_df.drop(key).columns
    old = col("_old")
    new = col("_new")
    before_df, after_df = (
        df.select(key, struct(value_cols)) for df in (old_df, new_df)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "deleted").otherwise("revised")
    )
    is_in_both = old.isNotNull() & new.isNotNull()
    column_diffs = [
        when(is_in_both & ~old[name].eqNullSafe(new[name]), name) for name in value_cols
    ]
    changed_columns = array_compact(array(column_diffs)).alias("changed_columns")
    return (
        before_df.toDF(key, "_old")
        .join(after_df.toDF(key, "_new"), key, "full")
        .filter(~old.eqNullSafe(new))
        .select(key, change_type.alias("change"), changed_columns, "_new.*")
    )


def decade_transitions(
    target_df: DataFrame, updates_df: DataFrame, value_col: str
) -> DataFrame:
    """Count revised records by their old and new order of magnitude, with the ``net_change``.

    ``old_decade`` or ``new_decade`` is null where the record is absent or has no value of at
    least 1. Records with no revision in the feed are excluded.
    """
    valid_value = when(is_valid(value_col, "positive"), col(value_col))
    updated_ids = checkpoint_and_measure(updates_df.select("row_id").distinct())
    before_df = filter_by_keys(target_df, updated_ids).select(
        "row_id", valid_value.alias("old")
    )
    after_df = get_latest_revisions(updates_df.select(*REVISION_COLUMNS, value_col))
    return (
        after_df.select("row_id", when(~col("is_deleted"), valid_value).alias("new"))
        .join(before_df, "row_id", "left")
        .groupBy(
            integer_log10("old").alias("old_decade"),
            integer_log10("new").alias("new_decade"),
        )
        .agg(
            count("*").alias("n"),
            (sum_or_zero("new") - sum_or_zero("old")).alias("net_change"),
        )
    )
