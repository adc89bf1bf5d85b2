"""Sharded lookup of :mod:`placemill.llm.token_blocks` words in a vocabulary of any size.

The vocabulary becomes too large to broadcast at well under a gigabyte of text, and a join with one
row per word per block would shuffle more bytes than the corpus contains. Instead, both sides are
hash-partitioned by word into shards, and each block emits one row per shard. If a shard would
receive too many words, the blocks are also partitioned into stripes, and the shard is replicated
to each stripe. This also spreads hot words, which occur in every block, across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from placemill.llm.hashing import hash_ranges
from placemill.llm.text import run_offsets, to_byte_buffer
from placemill.llm.token_blocks import StoredBlocks, compress, decompress
from placemill.operators.small_tables import MeasuredTable

# Must match the seed of Spark's xxhash64, which is used to shard the vocabulary.
_SPARK_HASH_SEED = 42
# Limits replication to about one vocabulary entry, across all replicas, per this many corpus words.
_WORDS_PER_ENTRY = 16

_LOOKUP_REQUEST_SCHEMA = "block long, shard long, words string, gaps binary"
_LOOKUP_RESULT_SCHEMA = "block long, gaps binary, tokens binary"


def look_up_words(
    blocks: StoredBlocks,
    vocabulary: MeasuredTable,
    unknown_token: int,
    words_per_group: int,
    fan_out: int,
) -> DataFrame:
    """Return the marked blocks with ``words`` replaced by the lookup results in ``found``.

    ``vocabulary`` maps each unique ``word`` to its ``token``; out-of-vocabulary words get
    ``unknown_token``. There is one group per ``words_per_group`` corpus words, counting duplicates.
    The shard count exceeds ``fan_out`` only if the vocabulary size requires it.
    """
    num_groups = blocks.tokens[1] // words_per_group + 1
    shards = max(
        min(num_groups, fan_out), vocabulary.rows * _WORDS_PER_ENTRY // words_per_group
    )
    num_stripes = -(-num_groups // shards)
    vocab_shards_df = (
        vocabulary.table.groupBy(pmod(xxhash64("word"), lit(shards)).alias("shard"))
        .agg(collect_list("word").alias("words"), collect_list("token").alias("tokens"))
        .withColumn(
            "stripe", explode(sequence(lit(0), lit(num_stripes - 1).cast("long")))
        )
    )
    results_df = (
        blocks.table.select("block", "words")
        .mapInArrow(partial(_split_by_shard, shards=shards), _LOOKUP_REQUEST_SCHEMA)
        .withColumn("stripe", pmod(xxhash64("block"), lit(num_stripes)))
        .groupBy("shard", "stripe")
        .cogroup(vocab_shards_df.groupBy("shard", "stripe"))
        .applyInArrow(
            lambda asked, shard: _look_up_in_shard(asked, shard, unknown_token),
            _LOOKUP_RESULT_SCHEMA,
        )
        .groupBy("block")
        .agg(collect_list(struct("gaps", "tokens")).alias("found"))
    )
    return blocks.marked.drop("words").join(results_df.hint("merge"), "block")


def read_tokens(blocks: pa.RecordBatch | pa.Table, row: int) -> np.ndarray:
    """Decode a block from :func:`look_up_words` into one token per word of its texts."""
    shard_results = blocks["found"][row].as_py()
    codes = np.concatenate(
        [np.cumsum(decompress(result["gaps"])) for result in shard_results]
    )
    tokens_by_code = np.empty(len(codes), np.int64)
    tokens_by_code[codes] = np.concatenate(
        [decompress(result["tokens"]) for result in shard_results]
    )
    return tokens_by_code[decompress(blocks["codes"][row].as_py())]


def _split_by_shard(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and shard, with its words and their delta-encoded codes (``gaps``)."""
    for batch in batches:
        for row, block in enumerate(batch["block"].to_pylist()):
            words = pc.split_pattern(batch["words"][row : row + 1], " ").flatten()
            data, byte_offsets = to_byte_buffer(words)
            shard_ids = (
                hash_ranges(
                    data, byte_offsets[:-1], byte_offsets[1:], _SPARK_HASH_SEED
                ).view(np.int64)
                % shards
            )
            codes = np.argsort(shard_ids, kind="stable")
            used_shards, sizes = np.unique(shard_ids, return_counts=True)
            offsets = run_offsets(sizes)
            columns = {
                "block": np.full(len(used_shards), block),
                "shard": used_shards,
                "words": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, words.take(codes)), " "
                ),
                "gaps": [
                    compress(np.diff(c, prepend=0))
                    for c in np.split(codes, offsets[1:-1])
                ],
            }
            yield pa.record_batch(columns)


def _look_up_in_shard(asked: pa.Table, shard: pa.Table, unknown_token: int) -> pa.Table:
    vocab_words, tokens = (
        shard[name].combine_chunks().flatten() for name in ("words", "tokens")
    )
    words = pc.split_pattern(asked["words"].combine_chunks(), " ")
    indexes = (
        pc.index_in(words.flatten(), vocab_words).fill_null(len(vocab_words)).to_numpy()
    )
    tokens_by_row = np.split(
        np.append(tokens.to_numpy(), unknown_token)[indexes],
        words.offsets.to_numpy()[1:-1],
    )
    return asked.select(["block", "gaps"]).append_column(
        "tokens", pa.array(map(compress, tokens_by_row))
    )
