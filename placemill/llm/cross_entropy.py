"""Score documents by the cross-entropy difference between a target and a background language model.

Both n-gram models share the same vocabulary, order and smoothing. One is trained on the target
documents and the other on all documents. Counts are never pruned, sampled or broadcast: each block
of documents sends its distinct n-grams and their counts to the shards that own them. Each shard
aggregates the counts and returns the totals to every block, so a frequent n-gram costs one entry
per block. When the shard count exceeds the fan-out limit, intermediate relays merge the counts of
several blocks and forward them. Task size is therefore independent of corpus size, and 100 TB needs
two levels of relays.

Texts are read once, into :mod:`placemill.llm.token_blocks`, and are never shuffled. The vocabulary
table can be any size and is never broadcast; see :mod:`placemill.llm.word_lookup`.

See R. Moore and W. Lewis, "Intelligent Selection of Language Model Training Data", ACL 2010.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from placemill.functions.columns import ColumnOrName, as_column
from placemill.llm.text import SLICE_BYTES, run_offsets, run_indices, sanitize_text
from placemill.llm.token_blocks import (
    compress,
    distinct,
    decompress,
    mark_target_documents,
    read_block_documents,
    store_blocks,
    count_target_words,
)
from placemill.llm.word_lookup import look_up_words, read_tokens
from placemill.operators.numbering import number_rows
from placemill.operators.small_tables import checkpoint_and_measure
from placemill.storage.workspace import checkpoint

# Target number of n-gram occurrences per shard, including duplicates.
NGRAMS_PER_SHARD = 4_000_000
# Maximum number of shards that a block or relay partitions its n-grams across.
FAN_OUT = 512

# An n-gram key is an integer with one digit per token. Token IDs are never 0, so keys of different
# orders cannot collide.
_BOUNDARY, _UNKNOWN = 1, 2
# If exact keys could exceed this value, n-grams are hashed to 64 bits instead.
_MAX_NGRAM = 2**63 - 1
_MAX_ORDER = 3
# The sign bit marks document-scoped hashes. It is never set in an exact key.
_PRIVATE_NGRAM = -(2**63)

_REQUEST_SCHEMA = "sender long, shard long, ngrams binary, counts binary"
_RESPONSE_SCHEMA = "sender long, shard long, counts binary"


class _ModelParams(NamedTuple):
    """Parameters shared by both models. Tuples hold (target, background) values."""

    order: int
    smoothing: float
    vocabulary_size: int
    is_hashed: bool
    tokens: tuple[int, int]
    documents: tuple[int, int]


class _ShardLevel(NamedTuple):
    """One level of the sharding tree. ``shards`` is the number of shards left to partition into."""

    shards: int
    fan_out: int
    level: int = 0


def cross_entropy_difference(
    docs: DataFrame,
    target: ColumnOrName | DataFrame,
    key: str = "doc_id",
    text: str = "text",
    order: int = 2,
    smoothing: float = 1000.0,
    shard_ngrams: int = NGRAMS_PER_SHARD,
    fan_out: int = FAN_OUT,
    window_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return ``key``, ``in_target``, ``n_tokens``, both losses and ``score`` for each row.

    ``target`` is either a row predicate or a DataFrame with the ``key`` of each target document.
    ``target_loss`` and ``background_loss`` are in bits per token, and ``score`` is the first minus
    the second: lower scores are closer to the target. Scoring is leave-one-out, so a document's own
    counts are excluded. Tokens are the lowercased words plus an end-of-document token; see
    :func:`build_shared_vocabulary`.

    Each order is smoothed towards the next lower order, and unigrams towards the uniform
    distribution, with a pseudocount of ``smoothing`` tokens. Background counts are scaled to the
    size of the target so that smoothing has the same weight in both models.

    N-gram keys are exact for vocabularies of up to 3 billion words at order 2 and 2 million at
    order 3. Larger vocabularies use 64-bit hashes, where any two n-grams collide and share their
    counts with probability 2**-64.

    Null and empty texts contain only the end token. A text larger than ``window_bytes`` is scored
    in full across several tasks, which share its per-document counts under 63-bit hashes. A null
    predicate is treated as false, a null key never matches the target table, and all scores are 0
    if the target is empty. Duplicate rows and rows with null IDs are all counted and returned.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 1 <= order <= _MAX_ORDER or smoothing <= 0:
        raise ValueError(
            f"the order must be from 1 to {_MAX_ORDER}, and the smoothing above 0"
        )
    is_target_table = isinstance(target, DataFrame)
    target_flag = (
        lit(False) if is_target_table else coalesce(as_column(target), lit(False))
    )
    rows = docs.select(col(key), sanitize_text(text), target_flag).toDF(
        "id", "text", "in_target"
    )
    stored = store_blocks(rows, order - 1, window_bytes)
    if is_target_table:
        stored = mark_target_documents(stored, target.select(col(key).alias("id")))
    vocabulary = checkpoint_and_measure(build_shared_vocabulary(stored.marked))

    split = _ShardLevel(stored.tokens[1] * order // shard_ngrams + 1, max(fan_out, 2))
    blocks = look_up_words(stored, vocabulary, _UNKNOWN, shard_ngrams, split.fan_out)
    vocabulary_size = vocabulary.rows + 2
    is_hashed = (vocabulary_size + 1) ** order > _MAX_NGRAM
    models = _ModelParams(
        order, smoothing, vocabulary_size, is_hashed, stored.tokens, stored.documents
    )
    requests = blocks.mapInArrow(
        partial(_emit_count_requests, models=models, split=split), _REQUEST_SCHEMA
    )
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, in_target boolean, serial long, n long, target double, all double"
    losses = [F.sum(bits_column) / F.sum("n") for bits_column in ("target", "all")]
    return (
        blocks.groupBy("block")
        .cogroup(_exchange_counts(requests, split).groupBy("sender"))
        .applyInArrow(
            lambda block, responses: _score_block(block, responses, models, split),
            schema,
        )
        .groupBy("serial", "id", "in_target")
        .agg(F.sum("n"), *losses, losses[0] - losses[1])
        .drop("serial")
        .toDF(key, "in_target", "n_tokens", "target_loss", "background_loss", "score")
    )


def build_shared_vocabulary(blocks: DataFrame) -> DataFrame:
    """Assign consecutive ``token`` IDs, from 3, to each ``word`` seen at least twice in the target.

    Both models map all other words to one unknown token, so neither gains from a larger vocabulary.
    """
    counts = count_target_words(blocks).groupBy("word").agg(F.sum("n").alias("n"))
    numbered = number_rows(checkpoint(counts.where("n > 1").select("word")))
    return numbered.select("word", (col("position") + _UNKNOWN).alias("token"))


class _NgramBlock(NamedTuple):
    """A block of documents encoded as n-grams. ``codes[k]`` holds the n-gram of order ``k + 1``
    ending at each token, as an index into the distinct ``ngrams``, which are sorted per order.

    A window cannot count n-grams in the rest of its document, so it stores each n-gram a second
    time under a document-scoped key. ``own_codes`` indexes those entries.
    """

    sizes: np.ndarray
    in_target: np.ndarray
    is_scored: np.ndarray  # per-token mask; False for tokens that only provide context
    ngrams: np.ndarray
    codes: list[np.ndarray]
    own_codes: list[np.ndarray]


def _read_block(
    blocks: pa.RecordBatch | pa.Table, row: int, models: _ModelParams
) -> _NgramBlock:
    sizes, in_target = read_block_documents(blocks, row)
    tokens = np.insert(read_tokens(blocks, row), np.cumsum(sizes - 1), _BOUNDARY)
    keys_by_order, base = [tokens], models.vocabulary_size + 1
    for lag in range(1, models.order):
        tokens = np.roll(tokens, 1)
        tokens[run_offsets(sizes)[:-1]] = _BOUNDARY
        if models.is_hashed:
            keys_by_order.append(_hash_keys(keys_by_order[-1]) ^ tokens)
        else:
            keys_by_order.append(keys_by_order[-1] + tokens * base**lag)

    is_scored = np.ones(len(tokens), bool)
    if window := blocks["window"][row].as_py():
        is_scored[: window["lead"]], is_scored[-1] = False, window["is_last"]
        serial = blocks["serial"][row].as_py()
        keys_by_order += [
            _hash_keys(_hash_keys(keys) ^ serial) | _PRIVATE_NGRAM
            for keys in keys_by_order
        ]
    ngrams, codes = [], []
    for order_ngrams, order_codes in map(distinct, keys_by_order):
        codes.append(order_codes + sum(map(len, ngrams)))
        ngrams.append(order_ngrams)
    shared_codes = codes[: models.order]
    doc_codes = codes[models.order :]
    return _NgramBlock(
        sizes, in_target, is_scored, np.concatenate(ngrams), shared_codes, doc_codes
    )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(keys).view(np.int64)


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], models: _ModelParams, split: _ShardLevel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = _read_block(batch, row, models)
            in_target = np.repeat(block.in_target, block.sizes) & block.is_scored
            counts = np.zeros((2, len(block.ngrams)), np.int64)
            for codes in block.codes:
                np.add.at(counts[0], codes[in_target], 1)
            for codes in block.codes + block.own_codes:
                np.add.at(counts[1], codes[block.is_scored], 1)
            yield from _build_requests(
                block_id, 0, block.ngrams, counts, split
            ).to_batches()


def _exchange_counts(questions: DataFrame, split: _ShardLevel) -> DataFrame:
    """Return a response for each request, with its n-gram counts summed over all senders."""
    if split.shards <= split.fan_out:
        return questions.groupBy("shard").applyInArrow(_answer, _RESPONSE_SCHEMA)
    next_level = _ShardLevel(
        -(-split.shards // split.fan_out), split.fan_out, split.level + 1
    )

    def forward_requests(requests: pa.Table) -> pa.Table:
        ngrams, counts, _ = _merge_requests(requests)
        relay, shard = (requests[name][0].as_py() for name in ("relay", "shard"))
        return _build_requests(relay, shard, ngrams, counts, next_level)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams, _, request_indices = _merge_requests(requests)
        return _build_responses(
            requests, _gather_totals(ngrams, responses, next_level), request_indices
        )

    # Block IDs are sparse and need hashing. Relay IDs count up from 0, so they already spread evenly.
    relay = pmod(
        "sender" if split.level else xxhash64("sender"), lit(next_level.shards)
    )
    relays = questions.withColumn("relay", relay).groupBy("relay", "shard")
    responses = _exchange_counts(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), next_level
    )
    responses = responses.withColumn("parent", expr(f"shard div {split.fan_out}"))
    return relays.cogroup(responses.groupBy("sender", "parent")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _partition_ngrams(
    ngrams: np.ndarray, split: _ShardLevel
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the n-grams and yield each non-empty partition's ID and indices, in ID order."""
    hashes = pd.util.hash_array(ngrams) // split.fan_out**split.level
    partition_ids = (hashes % min(split.shards, split.fan_out)).astype(
        np.min_scalar_type(split.fan_out)
    )
    order = np.argsort(partition_ids, kind="stable")
    bounds = [0, *np.flatnonzero(np.diff(partition_ids[order])) + 1, len(order)]
    return (
        (int(partition_ids[order[start]]), order[start:stop])
        for start, stop in pairwise(bounds)
    )


def _build_requests(
    sender: int, parent: int, ngrams: np.ndarray, counts: np.ndarray, split: _ShardLevel
) -> pa.Table:
    """Build one row per shard with delta-encoded n-grams and their target and background counts."""
    rows = [
        {
            "sender": sender,
            "shard": parent * split.fan_out + partition_id,
            "ngrams": compress(np.diff(ngrams[indices], prepend=0)),
            "counts": compress(counts.take(indices, axis=1)),
        }
        for partition_id, indices in _partition_ngrams(ngrams, split)
    ]
    return pa.Table.from_pylist(rows)


def _merge_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct n-grams, their summed counts and each request's indices into them."""
    requested = [
        np.cumsum(decompress(deltas)) for deltas in questions["ngrams"].to_pylist()
    ]
    offsets = run_offsets(list(map(len, requested)))[1:-1]
    requested = np.concatenate(requested)
    ngrams, codes = distinct(requested)
    totals = np.zeros((2, len(ngrams)), np.int64)
    request_indices = np.split(codes, offsets)
    for indices, compressed in zip(request_indices, questions["counts"].to_pylist()):
        for model_totals, counts in zip(totals, decompress(compressed).reshape(2, -1)):
            np.add.at(model_totals, indices, counts)
    return ngrams, totals, request_indices


def _answer(questions: pa.Table) -> pa.Table:
    return _build_responses(questions, *_merge_requests(questions)[1:])


def _build_responses(
    questions: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    counts = pa.array(
        [compress(totals.take(indices, axis=1)) for indices in request_indices]
    )
    return questions.select(["sender", "shard"]).append_column("counts", counts)


def _gather_totals(
    ngrams: np.ndarray, responses: pa.Table, split: _ShardLevel
) -> np.ndarray:
    """Assemble a sender's n-gram totals from the responses to its :func:`_build_requests` rows."""
    totals = np.empty((2, len(ngrams)), np.int64)
    counts_by_shard = responses.sort_by("shard")["counts"].to_pylist()
    for (_, indices), counts in zip(
        _partition_ngrams(ngrams, split), counts_by_shard, strict=True
    ):
        totals[0][indices], totals[1][indices] = decompress(counts).reshape(2, -1)
    return totals


def _score_block(
    stored: pa.Table, responses: pa.Table, models: _ModelParams, split: _ShardLevel
) -> pa.Table:
    """Return each document's token count in this block and its total loss in bits per model."""
    block = _read_block(stored, 0, models)
    totals = _gather_totals(block.ngrams, responses, split)
    doc_starts = run_offsets(block.sizes)[:-1]
    if window := stored["window"][0].as_py():
        doc_counts = [totals[1][codes] for codes in block.own_codes]
        doc_sizes = window["document_size"]
    else:
        doc_key_offsets = run_indices(block.sizes) * len(block.ngrams)
        doc_codes = (distinct(doc_key_offsets + codes)[1] for codes in block.codes)
        doc_counts = [np.bincount(codes).astype(np.int32)[codes] for codes in doc_codes]
        doc_sizes = block.sizes
    columns = {
        "id": stored["ids"][0].values,
        "in_target": block.in_target,
        "serial": stored["serial"][0].as_py() + np.arange(len(doc_starts)),
        "n": np.add.reduceat(block.is_scored.astype(np.int64), doc_starts),
    }
    for model, name in enumerate(["target", "all"]):
        probs = _token_probabilities(
            block, totals[model], doc_counts, doc_sizes, models, model
        )
        probs[~block.is_scored] = 1
        columns[name] = -np.add.reduceat(np.log2(probs, out=probs), doc_starts)
    return pa.table(columns)


def _token_probabilities(
    block: _NgramBlock,
    totals: np.ndarray,
    doc_counts: list[np.ndarray],
    doc_sizes: np.ndarray | int,
    models: _ModelParams,
    model: int,
) -> np.ndarray:
    """Return each token's probability under one model, excluding its own document's counts."""
    is_counted = block.in_target | bool(model)
    weight = models.tokens[0] / max(models.tokens[model], 1) / models.smoothing
    context_counts = np.repeat(
        (models.tokens[model] - doc_sizes * is_counted) * weight, block.sizes
    )
    probs = np.full(len(context_counts), 1 / models.vocabulary_size)
    for codes, held_out_counts in zip(block.codes, doc_counts):
        ngram_counts = (
            totals[codes] - held_out_counts * np.repeat(is_counted, block.sizes)
        ) * weight
        probs += ngram_counts
        context_counts += 1
        probs /= context_counts
        context_counts[1:] = ngram_counts[:-1]
        context_counts[run_offsets(block.sizes)[:-1]] = (
            models.documents[model] - is_counted
        ) * weight
    return probs
