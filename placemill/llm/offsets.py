"""Convert between UTF-8 code point and byte offsets using a sparse index of multibyte characters.

The two offsets are equal for ASCII, so only multibyte characters are indexed, each with its
position and the cumulative count of extra bytes. A binary search finds the last multibyte character
before an offset, and the result is computed from there. Pure ASCII has an empty index, and the text
is never decoded.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from placemill.llm.text import SLICE_BYTES, run_offsets

# Minimum lead byte of a two-, three- and four-byte character.
_LEAD_OF_TWO = 0xC0
_LEAD_OF_THREE = 0xE0
_LEAD_OF_FOUR = 0xF0


class _MultibyteWindow(NamedTuple):
    """The multibyte characters that start in one window of the data."""

    at_byte: np.ndarray
    at_char: np.ndarray
    excess: np.ndarray  # prefix sums of their extra bytes, starting at 0


class Utf8OffsetIndex:
    """Maps between code point and byte offsets in valid UTF-8 ``data``.

    Data larger than ``window_bytes`` is indexed one window at a time on each conversion, so the
    full index of a very large text is never held in memory.
    """

    def __init__(self, data: np.ndarray, window_bytes: int = SLICE_BYTES):
        self._data = data
        self._window_bytes = window_bytes
        self._held = list(self._scan()) if len(data) <= window_bytes else None

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each code point."""
        byte_offsets = np.array(char_offsets, np.int64)
        for window in self._windows():
            byte_offsets += window.excess[window.at_char.searchsorted(char_offsets)]
        return byte_offsets

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the code point index containing each byte. The end maps to one past the last."""
        char_offsets = np.array(byte_offsets, np.int64)
        for window in self._windows():
            prev_index = np.maximum(window.at_byte.searchsorted(byte_offsets) - 1, 0)
            excess_before = window.excess[prev_index]
            excess_after = window.excess[prev_index + 1]
            char_offsets -= np.clip(
                excess_before + byte_offsets - window.at_byte[prev_index],
                excess_before,
                excess_after,
            )
        return char_offsets

    def _windows(self) -> Iterable[_MultibyteWindow]:
        return self._scan() if self._held is None else self._held

    def _scan(self) -> Iterator[_MultibyteWindow]:
        total_excess = 0
        for start in range(0, len(self._data), self._window_bytes):
            window = self._data[start : start + self._window_bytes]
            lead_offsets = np.flatnonzero(window >= _LEAD_OF_TWO) + start
            if len(lead_offsets):
                lead_bytes = self._data[lead_offsets]
                excess = run_offsets(
                    1 + (lead_bytes >= _LEAD_OF_THREE) + (lead_bytes >= _LEAD_OF_FOUR)
                )
                yield _MultibyteWindow(
                    lead_offsets, lead_offsets - excess[:-1] - total_excess, excess
                )
                total_excess += excess[-1]
