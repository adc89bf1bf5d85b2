"""Pack documents into training sequences with little padding and no unnecessary splits.

:func:`chunk_documents` tokenizes documents and splits only those that exceed the capacity,
:func:`pack_pieces` assigns each piece to a sequence, and :func:`assemble_sequences` concatenates
the token ids. The bin-packing solver sees only lengths. These are randomly partitioned into shards
of bounded size, so each shard reflects the length distribution of the corpus, and each shard is
solved in its own task by :mod:`placemill.llm.bin_completion`.
"""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from placemill.llm.bin_completion import complete_bins
from placemill.llm.bpe import ID_BYTES, Vocabulary, count_ids, encode
from placemill.llm.text import run_offsets, run_indices
from placemill.operators.numbering import running_totals
from placemill.operators.small_tables import skew_safe_join
from placemill.storage.workspace import materialize

# Gives a shard enough pieces of each length to fill its sequences, and solves in about a second.
PIECES_PER_SHARD = 16_384
STEPS_PER_PIECE = 25


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and split documents into rows of ``key``, ``piece``, ``start``, ``length``, ``ids``.

    Each document is encoded as its token ids followed by ``end_id``. If it exceeds ``capacity``,
    the first piece holds the remainder and all later pieces are full. ``piece`` is zero-based, and
    ``start`` is the token offset within the document.

    Null and empty texts yield one piece containing only ``end_id``, and long texts are never
    truncated. Duplicate rows and rows with null keys each yield their own pieces. Other columns are
    ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least 1 token, not {capacity}")
    token_ids = concat(
        encode(text, vocabulary), lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    last_piece = floor((count_ids("ids") - 1) / capacity).cast("int")
    end = count_ids("ids") - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    piece_token_ids = substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
    return (
        docs.select(col(key).alias("id"), token_ids.alias("ids"))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .select("id", "piece", start, end - start, piece_token_ids)
        .toDF(key, "piece", "start", "length", "ids")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key: str = "doc_id",
    shard_pieces: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    ``pieces`` must have ``key``, ``piece`` and a ``length`` from 1 to ``capacity``; for other
    lengths both new columns are null. Existing columns with those two names are replaced, and all
    others are preserved. Each shard's search is limited to ``steps_per_piece`` steps per piece and
    returns the best packing found. Ties are broken by a hash of ``key`` and ``piece``, so reruns
    group the same pieces together. Duplicate rows and rows with null keys are each placed
    separately, and empty input gives an empty result.
    """
    input_df = pieces.drop("sequence_id", "offset")
    indexed_df = input_df.select(
        monotonically_increasing_id().alias("row"), struct("*").alias("piece")
    )
    indexed_df = materialize(indexed_df, "pieces")
    length = col("piece.length")
    sort_hash = xxhash64(col("piece")[key], "piece.piece").alias("draw")
    is_short = length.between(1, capacity - 1).eqNullSafe(True)
    short_df = indexed_df.filter(is_short)

    numbered_df = running_totals(
        short_df.select("row", length, sort_hash), ["draw", "length", "row"]
    )
    num_shards = max(1, -(-short_df.count() // shard_pieces))
    solve = partial(_pack_shard, capacity=capacity, steps_per_piece=steps_per_piece)
    assignments_df = (
        numbered_df.select(
            "row", "length", "position", (col("position") % num_shards).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: solve(shard), "row long, sequence_id long, offset long"
        )
    )
    # Full pieces bypass the solver, which keeps their token ids out of the join.
    packed_df = skew_safe_join(short_df, assignments_df, ["row"])
    packed_df = packed_df.unionByName(
        indexed_df.filter(~is_short), allowMissingColumns=True
    )
    # Sequences of short pieces get odd ids, and those filled by a single piece get even ids.
    is_full = length == capacity
    shared_sequence_id = 2 * col("sequence_id") - 1
    return packed_df.select(
        "piece.*",
        when(is_full, 2 * col("row"))
        .otherwise(shared_sequence_id)
        .alias("sequence_id"),
        when(is_full, 0).otherwise(col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and the ``keys`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", col(key).alias("key"), "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            "pieces.key",
            "pieces.offset",
        )
        .toDF("sequence_id", "ids", "keys", "offsets")
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack the shard's lengths, then assign each resulting slot to a piece of that length."""
    shard = shard.sort_by([("length", "ascending"), ("position", "ascending")])
    bins = complete_bins(
        shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    piece_counts = list(map(len, bins))
    bin_starts = run_offsets(piece_counts)[run_indices(piece_counts)]
    token_offsets = run_offsets(lengths)
    ordered_pieces = shard.take(np.argsort(np.argsort(lengths, kind="stable")))
    return pa.table(
        {
            "row": ordered_pieces["row"],
            "sequence_id": ordered_pieces["position"].take(bin_starts),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
        }
    )
