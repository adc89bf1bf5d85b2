"""Byte-level BPE encoding and decoding.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, the layout
that training code memory-maps. Words are deduplicated within each slice of rows, so merges run once
per distinct word; see :mod:`placemill.llm.merge_tree`. No shuffle is required.
"""

import base64
import json
import os
from collections.abc import Mapping
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, octet_length

from placemill.functions.columns import ColumnOrName, as_column
from placemill.llm.merge_tree import Merges, merge_words
from placemill.llm.text import (
    apply_in_slices,
    run_offsets,
    slice_by_bytes,
    sanitize_text,
)

# GPT-2's pre-tokenization pattern for splitting text into words. Tokens never span two words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

# Larger slices benefit more from word deduplication, and encoding needs little memory per byte.
_SLICE_BYTES = 16 << 20
# Chunks take about 20x their size as Python strings, so they are split in small batches.
_SPLIT_BYTES = 64 << 10


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables, read once from a local file and serialized with the tasks."""

    tokens: pa.Array  # token bytes indexed by id; null for unused ids
    byte_ids: np.ndarray  # token id of each single byte
    merges: Merges
    prefers_whole_words: (
        bool  # whether to skip merges for words already in the vocabulary
    )


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> Vocabulary:
    """Read a ``.tiktoken`` file. Two tokens that concatenate to a third merge at its rank."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    merge_rules = [
        (ids[token[:split_at]], ids[token[split_at:]], rank, rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    ]
    return _build_vocabulary(ids, merge_rules, prefers_whole_words=True)


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a plain byte-level BPE in the ``tokenizers`` JSON format. Only listed pairs merge."""
    tokenizer = json.loads(Path(path).read_bytes())
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        tokenizer.get("normalizer")
        or "merges" not in model
        or required_config.items() - pre_tokenizer.items()
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    # Printable bytes are stored as is; the rest map, in order, to code points from U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
    ids = model["vocab"]
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return _build_vocabulary(
        {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in ids.items()
        },
        [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)],
        prefers_whole_words=model.get("ignore_merges", False),
    )


def encode(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Encode text of any length to token ids, without truncation. Null or empty text yields no ids.

    Special token strings are treated as ordinary text. When pairs tie on rank, the leftmost merges
    first. As a column expression, this preserves all rows (including duplicates) and all other
    columns, and an empty DataFrame stays empty.
    """
    encode_texts = partial(_encode, vocabulary=vocabulary)
    return apply_in_slices(encode_texts, sanitize_text(text), "binary", _SLICE_BYTES)


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null yields empty bytes, and unknown ids decode to U+FFFD."""
    decode_ids = partial(_decode, tokens=vocabulary.tokens)
    return apply_in_slices(decode_ids, coalesce(as_column(ids), lit(b"")), "binary")


def round_trip(text: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Return a struct of a text's token ``ids`` and ``decoded`` bytes, to validate a vocabulary.

    Equivalent to :func:`encode` followed by :func:`decode`, in one Python worker instead of two.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        decoded = pa.concat_arrays(
            [_decode(ids[rows], vocabulary.tokens) for rows in slice_by_bytes(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result_type = "struct<ids: binary, decoded: binary>"
    return apply_in_slices(
        encode_and_decode, sanitize_text(text), result_type, _SLICE_BYTES
    )


def count_ids(ids: ColumnOrName) -> Column:
    """Return the number of token ids as a bigint."""
    return floor(octet_length(as_column(ids)) / ID_BYTES)


def _build_vocabulary(
    ids: Mapping[bytes, int], merge_rules: list, prefers_whole_words: bool
) -> Vocabulary:
    id_to_token = {token_id: token for token, token_id in ids.items()}
    tokens = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(tokens, byte_ids, Merges.of(merge_rules), prefers_whole_words)


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode texts, using a cheap pre-split so the regex runs only on distinct chunks."""
    chunks, chunk_offsets = _split_into_chunks(texts)
    words, word_offsets = _split_chunks_into_words(chunks.dictionary)
    word_ids = _encode_words(words.dictionary, vocabulary)
    chunk_ids = _concat_runs(word_ids.take(words.indices), word_offsets)
    return _concat_runs(chunk_ids.take(chunks.indices), chunk_offsets)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks and each text's offset into them."""
    data, offsets = _unpack(texts)
    is_boundary = _find_safe_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _pack(data, boundaries).dictionary_encode(), boundaries.searchsorted(offsets)


def _split_chunks_into_words(chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and each chunk's offset into them."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    words = []
    counts = []
    for rows in slice_by_bytes(chunks, _SPLIT_BYTES):
        matches = list(map(find_words, chunks[rows].cast(pa.string()).to_numpy(False)))
        words.append(pa.array(chain.from_iterable(matches), pa.binary()))
        counts += map(len, matches)
    words = pa.chunked_array(words, pa.binary()).combine_chunks()
    return words.dictionary_encode(), run_offsets(counts)


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag spaces and newlines that follow non-whitespace, where the pattern always splits.

    Only visible ASCII and two-byte characters from U+00C0 are recognized as non-whitespace.
    """
    is_visible = (data > 0x20) & (data < 0x80)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_boundary


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = _unpack(words)
    tokens = vocabulary.byte_ids[data]
    word_lengths = np.diff(offsets)
    if vocabulary.prefers_whole_words:
        whole_word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        tokens[np.repeat(whole_word_ids >= 0, word_lengths)] = -1
        tokens[offsets[:-1][whole_word_ids >= 0]] = whole_word_ids[whole_word_ids >= 0]
    tokens = merge_words(tokens, word_lengths, vocabulary.merges)
    valid_indices = np.flatnonzero(tokens >= 0)
    return _pack(
        tokens[valid_indices].astype("<u4"),
        valid_indices.searchsorted(offsets) * ID_BYTES,
    )


def _decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = _unpack(ids)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"ids take {ID_BYTES} bytes each")
    token_bytes = pa.concat_arrays([tokens, pa.nulls(1, pa.binary())])
    token_bytes = token_bytes.fill_null("\N{REPLACEMENT CHARACTER}".encode())
    clipped_ids = np.minimum(data.view("<u4"), len(tokens))
    return _concat_runs(token_bytes.take(clipped_ids), offsets // ID_BYTES)


def _unpack(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string array and its zero-based offsets."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_runs(strings: pa.Array, run_boundaries: np.ndarray) -> pa.Array:
    """Concatenate runs of adjacent strings without copying the data buffer."""
    data, offsets = _unpack(strings)
    return _pack(data, offsets[run_boundaries])
