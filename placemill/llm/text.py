"""Text as the operators see it: as columns, as slices of Arrow batches, as windows and as words.

A task goes through its texts in :func:`slices`. A text that is longer than a slice is alone in its
own, and is worked off in :func:`windows`.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    translate,
    when,
)

from placemill.functions.columns import ColumnOrName, as_column

# Working arrays take some 40 times the size of the text, so tasks go through it in slices.
SLICE_BYTES = 4 << 20
# For work that gains little from seeing many texts at once.
WINDOW_BYTES = 1 << 20

# Letters are hashed as the digits of a number in this base, modulo 2**64.
HASH_BASE = np.uint64(0x100000001B3)

_SPACE = ord(" ")
# What is part of no word: ASCII other than letters and digits, and the space, commas and stops of
# the scripts that do without ASCII.
_WORD_SEPARATOR_PATTERN = rb"[\x00-/:-@\[-`{-\x7f]" + "|\u3000|、|。|！|，|？".encode()


def sanitize_text(column: ColumnOrName) -> Column:
    """A text with null as empty, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else. ``lower`` is much faster where it does just that."""
    is_ascii = octet_length(text) == length(text)
    by_letter = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(by_letter)


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut strings into runs of at most ``max_bytes``. A longer string is a run of its own."""
    return slice_by_size(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to at most ``limit``, or that have only one item."""
    ends, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(start + 1, int(ends.searchsorted(ends[start] + limit, "right")) - 1)
        yield slice(start, stop)
        start = stop


def iter_text_windows(
    texts: pa.Array, max_bytes: int, gap: bytes = _WORD_SEPARATOR_PATTERN
) -> Iterator[pa.Array]:
    """One of the :func:`slices` as it is or, if it is one long text, as consecutive parts of that.

    Each part ends at the first character beyond ``max_bytes`` that matches ``gap``, so no word is
    cut. Nothing is copied.
    """
    if len(texts) != 1:
        yield texts
        return
    data, start = to_byte_buffer(texts)[0], 0
    while found := re.compile(gap).search(data, start + max_bytes):
        yield from_byte_buffer(data, [start, found.start()])
        start = found.start()
    yield from_byte_buffer(data, [start, len(data)])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings laid end to end, without a copy, and the :func:`bounds_of` each."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind, texts.offset + len(texts) + 1)[texts.offset :]
    own = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return own, (bounds - bounds[0]).astype(np.int64)


def from_byte_buffer(data: np.ndarray, bounds: Sequence[int] | np.ndarray) -> pa.Array:
    """The strings between consecutive bounds in UTF-8 bytes, without a copy."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """A column that ``function`` computes from bounded :func:`slices` of a column.

    That column holds strings, or structs whose first field is a string.
    """

    def by_slice(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            texts = values.field(0) if pa.types.is_struct(values.type) else values
            for run in slice_by_bytes(texts, max_bytes):
                yield function(values[run])
            pa.default_memory_pool().release_unused()

    # Otherwise the optimizer repeats the call for each filter or function that uses its result.
    return arrow_udf(by_slice, result_type).asNondeterministic()(column)


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """For each element of runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """For each element of runs of these sizes, its place in its run."""
    bounds = run_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class TokenizedTexts(NamedTuple):
    """The words of several texts, laid end to end."""

    vocabulary: pa.Array  # each word once, in lower case
    codes: np.ndarray  # for each word, its index in the vocabulary
    spans: (
        np.ndarray
    )  # for each word, the characters of its text at which it starts and ends
    counts: np.ndarray  # for each text, its number of words


def split_words(texts: pa.Array, categories: str = "LM") -> TokenizedTexts:
    """Find the runs of characters of some Unicode categories, by default letters and marks."""
    strings = texts.to_pylist()
    points = code_points(" ".join(["", *strings, ""]))
    folded = np.zeros(points.max() + 1, "<u4")
    folded[points] = _SPACE
    for character in map(chr, np.flatnonzero(folded)):
        if unicodedata.category(character)[0] in categories:
            folded[ord(character)] = ord(character.lower()[0])
    points = folded[points]

    spans = np.flatnonzero(np.diff(points != _SPACE)).reshape(-1, 2)
    text_starts = run_offsets(np.array([len(text) + 1 for text in strings]))
    counts = np.diff(spans[:, 0].searchsorted(text_starts))
    spans -= np.repeat(text_starts[:-1], counts)[:, None]
    spaced = pa.array([points.tobytes().decode("utf-32-le").strip()])
    words = (
        pc.ascii_split_whitespace(spaced).flatten()[: len(spans)].dictionary_encode()
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), spans, counts)
