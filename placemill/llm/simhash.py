"""Near-duplicate detection with SimHash and multi-index hashing.

If two fingerprints differ in at most ``d`` bits, then their low halves differ in at most ``d // 2``
or their high halves in at most ``(d - 1) // 2``. Each half is therefore indexed separately. Every
fingerprint probes a small Hamming ball around its halves, and candidates are verified on all 64
bits.

Fingerprints are deduplicated first. A bucket that is still oversized, for example because of many
near duplicates, is indexed recursively on its remaining bits. This limits each probe to
``MAX_BUCKET`` comparisons without missing any pair.
"""

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from placemill.functions.columns import ColumnOrName
from placemill.llm.groups import deduplicate_by_group, assign_duplicate_groups, text_key
from placemill.llm.hashing import hash_ranges
from placemill.llm.text import (
    WINDOW_BYTES,
    apply_in_slices,
    run_offsets,
    to_byte_buffer,
    run_indices,
    positions_in_runs,
    sanitize_text,
    iter_text_windows,
)
from placemill.operators.small_tables import skew_safe_join, checkpoint_and_measure
from placemill.storage.workspace import materialize

SEED = 42
# A bucket with only 8 free bits holds at most 256 fingerprints, so splitting stops at that level.
MAX_BUCKET = 256
_SEGMENT_BITS = (32, 16, 8)

_SPACE = ord(" ")
# Translation table that lowercases letters and maps whitespace to a space, both for ASCII only.
_FOLDED = b"".join(bytes([value]).lower().strip() or b" " for value in range(256))
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(
    text: ColumnOrName, shingle_words: int = 3, window_bytes: int = WINDOW_BYTES
) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, including duplicates. Text shorter than a
    shingle is treated as one shingle, and null text or text without words gives 0. Long texts are
    processed in windows of about ``window_bytes``, split on whitespace.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least 1 word, not {shingle_words}")
    hash_texts = partial(
        _compute_fingerprints, shingle_words=shingle_words, window_bytes=window_bytes
    )
    return apply_in_slices(hash_texts, sanitize_text(text), "bigint", window_bytes)


def find_near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the connected component, and the row with that id is marked as kept.

    Null and empty texts have fingerprint 0 and are matched like any other. Texts of any length are
    hashed in full, one window at a time. Duplicate rows are each counted and returned. A null id is
    kept only if its group has no non-null id. Other columns are ignored, and empty input gives an
    empty result.
    """
    marked = _mark_near_duplicates(docs, key, text, shingle_words, max_distance)
    return marked.select(
        col("id").alias(key),
        col("node").alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def drop_near_copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the full rows that :func:`find_near_copies` keeps, with one row when ids tie."""
    return deduplicate_by_group(
        docs,
        _mark_near_duplicates(docs, key, text, shingle_words, max_distance),
        key,
        text,
    )


def find_hamming_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find the pairs within Hamming distance ``max_distance`` in one column of distinct bigints.

    A pair may appear more than once and in either order.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"max_distance must be from 0 to 7, not {max_distance}")
    # ``shift`` is the offset of the free bits, which are not yet part of the bucket key. ``target``
    # is the value a probe looks up: its own fingerprint with some bits flipped.
    entries = fingerprints.toDF("found").withColumn("shift", lit(0))
    probes = entries.selectExpr("found AS asker", "found AS target", "shift")
    bucket_keys = ["shift", "fixed"]
    candidate_pairs = []
    for segment_bits in _SEGMENT_BITS:
        entries, probes = _index_segments(entries, segment_bits), _expand_probes(
            probes, segment_bits, max_distance
        )
        bucket_sizes = entries.groupBy(*bucket_keys).count()
        oversized = checkpoint_and_measure(
            bucket_sizes.filter(col("count") > MAX_BUCKET).select(bucket_keys)
        )
        if not oversized.rows or segment_bits == _SEGMENT_BITS[-1]:
            candidate_pairs.append(probes.join(entries.hint("merge"), bucket_keys))
            break
        within_limit = [
            skew_safe_join(df, oversized, bucket_keys, "anti")
            for df in (probes, entries)
        ]
        candidate_pairs.append(
            within_limit[0].join(within_limit[1].hint("merge"), bucket_keys)
        )
        probes, entries = (
            skew_safe_join(df, oversized, bucket_keys, "semi")
            for df in (probes, entries)
        )

    query, candidate = col("asker"), col("found")
    # Fingerprints in the same bucket match in both directions, so keep only one.
    is_needed = (col("target") != query) | (candidate < query)
    is_near = bit_count(query.bitwiseXOR(candidate)) <= max_distance
    return (
        reduce(DataFrame.unionByName, candidate_pairs)
        .filter(is_needed & is_near)
        .select(query, candidate)
    )


def _mark_near_duplicates(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        col(key).alias("id"),
        text_key(text).alias("text_key"),
        fingerprint(text, shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    groups = assign_duplicate_groups(
        nodes, find_hamming_pairs(nodes.select("node"), max_distance)
    )
    return (
        skew_safe_join(fingerprints, groups.drop("first_id", "size"), ["node"], "left")
        .withColumn("component_id", coalesce("component_id", "id"))
        .withColumn("group_size", coalesce("group_size", lit(1)))
        .withColumn("kept", col("id").eqNullSafe(col("component_id")))
    )


def _index_segments(entries: DataFrame, segment_bits: int) -> DataFrame:
    """Index each fingerprint once per half of its free bits, leaving the other half free."""
    next_shift = explode(array(col("shift") + segment_bits, "shift"))
    return entries.select("found", next_shift.alias("shift")).withColumn(
        "fixed", _mask_open_bits("found", segment_bits)
    )


def _expand_probes(
    probes: DataFrame, segment_bits: int, max_distance: int
) -> DataFrame:
    """Expand probes to the Hamming ball around each segment, within the remaining distance."""
    mask_structs = ", ".join(
        f"named_struct('mask', {sum(1 << bit for bit in flipped_bits)}L, 'high', {high}, 'cost', {cost})"
        for cost in range(max_distance + 1)
        for radius, high in [divmod(cost, 2)]
        for flipped_bits in combinations(range(segment_bits), radius)
    )
    return (
        probes.selectExpr(
            "*", "bit_count(asker ^ target) AS used", f"inline(array({mask_structs}))"
        )
        .withColumn(
            "moved", expr(f"target ^ shiftleft(mask, shift + high * {segment_bits})")
        )
        # The first flip is symmetric within a pair, so probe only toward the smaller value.
        .filter(f"used + cost <= {max_distance} AND (used > 0 OR moved <= asker)")
        .selectExpr(
            "asker", "moved AS target", f"shift + (1 - high) * {segment_bits} AS shift"
        )
        .withColumn("fixed", _mask_open_bits("target", segment_bits))
    )


def _mask_open_bits(column: str, segment_bits: int) -> Column:
    return expr(f"{column} & ~shiftleft({(1 << segment_bits) - 1}L, shift)")


def _compute_fingerprints(
    texts: pa.Array, shingle_words: int, window_bytes: int
) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64))
    total_shingles = 0
    overlap = np.zeros(0, np.uint8)
    for window in iter_text_windows(texts, window_bytes, gap=rb"[\t-\r ]"):
        words, offsets, word_counts = _normalize_whitespace(window, overlap)
        first_words = run_offsets(word_counts)[:-1]
        shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
        shingle_starts = np.repeat(first_words, shingle_counts) + positions_in_runs(
            shingle_counts
        )
        hashes = hash_ranges(
            words,
            offsets[shingle_starts],
            offsets[shingle_starts + shingle_words] - 1,
            SEED,
        )
        bit_counts = bit_counts + _count_set_bits(hashes, shingle_counts)
        total_shingles = total_shingles + shingle_counts
        overlap = words[offsets[max(len(offsets) - shingle_words, 0)] :]

    fingerprints = (
        np.packbits(2 * bit_counts > total_shingles[:, None], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )
    short_indices = np.flatnonzero((total_shingles == 0) & (word_counts > 0))
    ends = offsets[first_words[short_indices] + word_counts[short_indices]] - 1
    fingerprints[short_indices] = hash_ranges(
        words, offsets[first_words[short_indices]], ends, SEED
    )
    return pa.array(fingerprints.view(np.int64))


def _normalize_whitespace(
    texts: pa.Array, lead: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of lowercased words, their byte offsets, and the word count of each text.

    Each word is followed by one space. The words in ``lead`` are prepended to the first text.
    """
    data, offsets = to_byte_buffer(texts)
    lowercased = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
    delimited = np.append(lead, np.insert(lowercased, offsets[1:], _SPACE))
    keep_mask = delimited != _SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    words = delimited[keep_mask]
    text_ends = len(lead) + offsets[1:] + np.arange(len(texts))
    word_counts = np.diff(word_ends.searchsorted(text_ends, "right"), prepend=0)
    return words, np.append(0, np.flatnonzero(words == _SPACE) + 1), word_counts


def _count_set_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count set bits per position, least significant first, for each run of hashes in ``sizes``."""
    bin_offsets = run_indices(sizes) * 256
    counts_by_byte = (
        np.bincount(bin_offsets + byte_values, minlength=len(sizes) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return np.hstack(list(counts_by_byte))
