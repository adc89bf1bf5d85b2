"""Tokenize a corpus once and store it in dictionary-encoded blocks of a few megabytes.

Each block is one row, holding its vocabulary (``words``), its texts as vocabulary indices
(``codes``), and the ``ids`` and ``sizes`` of its documents. Documents are numbered consecutively
from ``serial``, and each size includes one end-of-document token. ``targets`` is a bitmap with one
bit per document, truncated after the last set bit.

A long text spans several dedicated blocks. Each has a ``window`` struct and starts with ``lead``
words repeated from the previous block as context.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    length,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from placemill.llm.text import (
    TokenizedTexts,
    slice_by_bytes,
    split_words,
    iter_text_windows,
)
from placemill.operators.small_tables import skew_safe_join, broadcast_if_small
from placemill.storage.workspace import checkpoint

# Unicode general categories: letters, marks and numbers.
_WORD_CATEGORIES = "LMN"
_WINDOW_TYPE = pa.struct(
    {"lead": pa.int64(), "is_last": pa.bool_(), "document_size": pa.int64()}
)
_COUNT_COLUMNS = ["target_tokens", "tokens", "target_documents", "documents"]
_BLOCK_SCHEMA = (
    "serial long, targets binary, sizes array<long>, words string, codes binary,"
    " window struct<lead: long, is_last: boolean, document_size: long>, "
) + ", ".join(f"{name} long" for name in _COUNT_COLUMNS)


class StoredBlocks(NamedTuple):
    """Checkpointed blocks, without (``table``) and with (``marked``) the ``targets`` column.

    ``tokens`` and ``documents`` are ``(target, total)`` counts.
    """

    table: DataFrame
    marked: DataFrame
    tokens: tuple[int, int]
    documents: tuple[int, int]


def store_blocks(df: DataFrame, context_words: int, window_bytes: int) -> StoredBlocks:
    """Tokenize rows of ``id``, ``text`` and ``in_target`` into blocks with a unique ``block`` ID.

    The blocks are checkpointed so that downstream steps stay consistent across task retries.
    """
    schema = f"ids array<{df.schema['id'].dataType.simpleString()}>, {_BLOCK_SCHEMA}"
    split_fn = partial(
        _split_blocks, context_words=context_words, window_bytes=window_bytes
    )
    blocks = df.mapInArrow(split_fn, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    observation = Observation()
    metrics = [zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    blocks = checkpoint(blocks.observe(observation, *metrics).drop(*_COUNT_COLUMNS))
    totals = tuple(observation.get[name] for name in _COUNT_COLUMNS)
    return StoredBlocks(blocks.drop("targets"), blocks, totals[:2], totals[2:])


def mark_target_documents(stored: StoredBlocks, target_ids: DataFrame) -> StoredBlocks:
    """Mark the documents whose ``id`` is in ``target_ids`` as the target set.

    Only IDs and positions go through the ID join, not the token data.
    """
    documents = stored.table.select(
        "block",
        "window",
        posexplode(arrays_zip("ids", "sizes")).alias("place", "member"),
    ).select(
        "block",
        "place",
        col("member.ids").alias("id"),
        # Count a multi-block text only once, in its last window.
        when(col("window").isNull(), col("member.sizes"))
        .when(col("window.is_last"), col("window.document_size"))
        .alias("size"),
    )
    block_targets = (
        skew_safe_join(documents, target_ids.dropna().distinct(), ["id"], "semi")
        .groupBy("block")
        .agg(
            arrow_udf(_to_bitmaps, "binary")(collect_list("place")).alias("targets"),
            F.sum("size").alias("tokens"),
            count("size").alias("documents"),
        )
    )
    observation = Observation()
    metrics = [zeroifnull(F.sum(name)).alias(name) for name in ("tokens", "documents")]
    targets = broadcast_if_small(
        block_targets.observe(observation, *metrics).select("block", "targets")
    )
    return stored._replace(
        marked=stored.table.join(targets, "block", "left"),
        tokens=(observation.get["tokens"], stored.tokens[1]),
        documents=(observation.get["documents"], stored.documents[1]),
    )


def count_target_words(marked_blocks: DataFrame) -> DataFrame:
    """Return the per-block count ``n`` of each ``word`` in the target documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row in (
            (batch, row) for batch in batches for row in range(len(batch))
        ):
            sizes, in_target = read_block_documents(batch, row)
            codes = decompress(batch["codes"][row].as_py())[
                np.repeat(in_target, sizes - 1)
            ]
            overlap = (batch["window"][row].as_py() or {}).get("lead", 0)
            unique_codes, counts = np.unique(codes[overlap:], return_counts=True)
            words = pc.split_pattern(batch["words"][row : row + 1], " ").flatten()
            yield pa.record_batch({"word": words.take(unique_codes), "n": counts})

    target_blocks = marked_blocks.filter(length("targets") > 0).drop("ids")
    return target_blocks.mapInArrow(count_words, "word string, n long")


def read_block_documents(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's document sizes and a boolean mask of its target documents."""
    sizes = blocks["sizes"][row].values.to_numpy()
    bitmap = blocks["targets"][row].as_py() or b"\0"
    return sizes, np.unpackbits(
        np.frombuffer(bitmap, np.uint8), count=len(sizes)
    ).astype(bool)


def compress(numbers: np.ndarray) -> bytes:
    """Compress integers with byte shuffling and Zstandard.

    Splitting into byte planes groups the many leading zeros into runs. The first output byte is
    the number of planes the largest value needs; higher planes are omitted.
    """
    unsigned = np.ascontiguousarray(numbers, "<i8").reshape(-1, 1).view("<u8")
    width = (int(unsigned.max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(unsigned.view(np.uint8).T[:width])
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(compressed: bytes) -> np.ndarray:
    """Decode the output of :func:`compress` into 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit keys and each input key's index into them.

    Sorting accesses memory sequentially, so it outperforms a hash table that exceeds the CPU cache.
    It is faster still when each key has enough spare bits to pack its position into the low bits.
    """
    index_bits = len(keys).bit_length()
    if int(keys.view(np.uint64).max(initial=0)).bit_length() + index_bits < 64:
        sorted_keys = keys << index_bits
        order = np.arange(len(keys))
        sorted_keys |= order
        sorted_keys.sort()
        np.bitwise_and(sorted_keys, (1 << index_bits) - 1, out=order)
        sorted_keys >>= index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    is_new = np.ones(len(keys), bool)
    codes = np.empty(len(keys), np.int32)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new[1:])
    ranks = is_new.astype(np.int32)
    ranks[:1] = 0
    codes[order] = np.cumsum(ranks, out=ranks)
    return sorted_keys[is_new], codes


def _to_bitmaps(places: pa.Array) -> pa.Array:
    bitmaps = [
        np.packbits(np.bincount(positions.values.to_numpy())).tobytes()
        for positions in places
    ]
    return pa.array(bitmaps, pa.binary())


def _split_blocks(
    batches: Iterator[pa.RecordBatch], context_words: int, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    serial = TaskContext.get().partitionId() << 33
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], window_bytes)
    ):
        windows, doc_sizes = [], 1
        for words, overlap in _iter_windows_with_context(
            rows["text"], context_words, window_bytes
        ):
            vocab_list = pa.ListArray.from_arrays(
                [0, len(words.vocabulary)], words.vocabulary
            )
            joined_vocab = pc.binary_join(vocab_list, " ")
            windows.append(
                (overlap, words.counts + 1, joined_vocab, compress(words.codes))
            )
            doc_sizes += words.counts - overlap

        in_target = rows["in_target"].to_numpy(False)
        totals = [doc_sizes @ in_target, doc_sizes.sum(), in_target.sum(), len(rows)]
        for window_number, (overlap, sizes, joined_vocab, codes) in enumerate(
            windows, start=1
        ):
            is_last = window_number == len(windows)
            window = {
                "lead": overlap,
                "is_last": is_last,
                "document_size": doc_sizes[0],
            }
            columns = {
                "ids": pa.ListArray.from_arrays([0, len(rows)], rows["id"]),
                "serial": [serial],
                "targets": [np.packbits(in_target).tobytes().rstrip(b"\0")],
                "sizes": [sizes],
                "words": joined_vocab,
                "codes": [codes],
                "window": pa.array(
                    [window if len(windows) > 1 else None], _WINDOW_TYPE
                ),
            }
            count_columns = {
                name: [total * is_last] for name, total in zip(_COUNT_COLUMNS, totals)
            }
            yield pa.record_batch(columns | count_columns)
        serial += len(rows)


def _iter_windows_with_context(
    texts: pa.Array, context_words: int, window_bytes: int
) -> Iterator[tuple[TokenizedTexts, int]]:
    """Yield each tokenized window and its overlap: up to ``context_words`` prepended words."""
    context = []
    for window in iter_text_windows(texts, window_bytes):
        with_context = (
            pc.binary_join_element_wise(*context, window, " ") if context else window
        )
        words = split_words(with_context, _WORD_CATEGORIES)
        yield words, len(context)
        context = words.vocabulary.take(
            words.codes[max(len(words.codes) - context_words, 0) :]
        ).to_pylist()
