"""Exact copies, found by a 128-bit content hash and confirmed byte for byte.

Only hashes are grouped. Texts are then read again for the rows that share a hash, and grouped by
their bytes, so a collision can never merge different texts. Both groupings combine before the
shuffle and every join salts hot keys, so one text may fill a third of the table. All of it runs in
built-in functions.
"""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha2,
    substring,
    unhex,
    when,
)

from placemill.llm.groups import deduplicate_by_group, text_key
from placemill.llm.text import lower_ascii
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.storage.workspace import materialize

# The content hash is the first 128 bits of SHA-256.
HASH_DIGITS = 32

KeepPolicy = Literal["smallest", "largest"]
_CHOOSERS = {"smallest": F.min, "largest": F.max}


def find_exact_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
) -> DataFrame:
    """For each row its ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the one with the smallest or largest id is kept. ``ignore_case`` lower-cases A
    to Z before texts are hashed and compared.

    A null text equals the empty one, and texts of any length are compared whole. Repeated rows each
    count and each come back. A null id is kept only where its group has no other. Other columns
    are ignored, and an empty table gives an empty result.
    """
    marks = _mark_duplicates(docs, key, text, keep, ignore_case)
    return marks.select(
        col("id").alias(key), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    keep: KeepPolicy = "smallest",
    ignore_case: bool = False,
) -> DataFrame:
    """The rows that :func:`find_exact_copies` keeps, whole. Of rows that tie on id, one stays."""
    return deduplicate_by_group(
        docs, _mark_duplicates(docs, key, text, keep, ignore_case), key, text
    )


def _mark_duplicates(
    docs: DataFrame, key: str, text: str, keep: KeepPolicy, ignore_case: bool
) -> DataFrame:
    if keep not in _CHOOSERS:
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    rows = docs.select(col(key), text_key(text), col(text)).toDF(
        "id", "text_key", "content"
    )
    hashes = materialize(
        _with_content_hash(rows, ignore_case).drop("content"), "hashes"
    )
    shared = hashes.groupBy("hash").count().filter(col("count") > 1).select("hash")
    suspects = checkpoint_and_measure(
        skew_safe_join(hashes, shared, ["hash"], "semi").select("text_key").distinct()
    )

    alone = skew_safe_join(hashes, suspects, ["text_key"], "anti").withColumns(
        {
            "group": col("hash"),
            "keep_id": col("id"),
            "group_size": lit(1).cast("bigint"),
        }
    )
    candidates = _with_content_hash(
        skew_safe_join(rows, suspects, ["text_key"], "semi"), ignore_case
    )
    marks = alone.unionByName(
        _group_by_bytes(materialize(candidates, "candidates"), keep)
    )
    return marks.withColumn("kept", col("id").eqNullSafe(col("keep_id")))


def _with_content_hash(rows: DataFrame, ignore_case: bool) -> DataFrame:
    """Turn ``content`` into the bytes that are compared, and add their digest and ``hash``."""
    text = coalesce(col("content").cast("string"), lit(""))
    return (
        rows.withColumn(
            "content", (lower_ascii(text) if ignore_case else text).cast("binary")
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("hash", unhex(substring("text_sha256", 1, HASH_DIGITS)))
    )


def _group_by_bytes(candidates: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Give rows their group. It carries its bytes back only if its hash is ambiguous."""
    collides = count("*").over(Window.partitionBy("hash")) > 1
    groups = (
        candidates.groupBy("hash", "content")
        .agg(_CHOOSERS[keep]("id").alias("keep_id"), count("*").alias("group_size"))
        .select(
            "hash",
            "keep_id",
            "group_size",
            when(collides, col("content")).alias("proof"),
        )
    )
    return (
        skew_safe_join(candidates, groups, ["hash"])
        .filter(col("proof").isNull() | (col("proof") == col("content")))
        .withColumn("group", concat("hash", coalesce("proof", lit(b""))))
        .drop("content", "proof")
    )
