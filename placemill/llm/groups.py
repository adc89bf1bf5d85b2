"""Build duplicate groups from links and deduplicate documents by group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from placemill.functions.columns import ColumnOrName
from placemill.operators.components import connected_components
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.storage.workspace import checkpoint, materialize


def assign_duplicate_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``nodes`` that belong to a group of more than one row, with group columns added.

    Each ``node`` represents ``size`` identical rows whose smallest ID is ``first_id``. ``group``
    identifies the connected component formed by ``links``, ``component_id`` is its smallest ID and
    ``group_size`` is its row count.
    """
    members = checkpoint(
        skew_safe_join(nodes, connected_components(links), ["node"], "left")
        .filter(col("component").isNotNull() | (col("size") > 1))
        .select(*nodes.columns, coalesce("component", "node").alias("group"))
    )
    group_stats = members.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("size").alias("group_size")
    )
    return skew_safe_join(members, group_stats, ["group"])


def text_key(text: ColumnOrName) -> Column:
    """Return a cheap text hash that distinguishes rows with duplicate or null IDs."""
    return xxhash64(text)


def deduplicate_by_group(
    docs: DataFrame, marked: DataFrame, key: str, text: str
) -> DataFrame:
    """Return the unique rows of ``docs`` plus exactly one ``kept`` row per duplicate group.

    ``marked`` holds each row's ``id``, :func:`text_key`, ``group``, ``group_size`` and ``kept``.
    The texts go through a single anti join against the rows to drop. They are read a second time
    only to break ties between kept rows with the same ID.
    """
    join_keys = ["id", "text_key"]
    duplicates = marked.filter(col("group_size") > 1).select(
        *join_keys, "group", "kept"
    )
    duplicates = materialize(duplicates, "copies")
    kept_rows = duplicates.filter("kept")
    tied_groups = checkpoint_and_measure(
        kept_rows.groupBy("group").count().filter(col("count") > 1).select("group")
    )
    tied_rows = skew_safe_join(kept_rows, tied_groups, ["group"], "semi").distinct()
    keys_to_drop = (
        duplicates.filter("NOT kept")
        .unionByName(tied_rows)
        .select(join_keys)
        .distinct()
    )

    rows = docs.select(col(key), text_key(text), struct("*")).toDF(*join_keys, "row")
    deduplicated = skew_safe_join(rows, keys_to_drop, join_keys, "anti").select("row.*")
    if not tied_groups.rows:
        return deduplicated
    return deduplicated.union(
        skew_safe_join(rows, tied_rows, join_keys)
        .dropDuplicates(["group"])
        .select("row.*")
    )
