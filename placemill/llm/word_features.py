"""Word features for the sequence tagger, encoded as 64-bit hashes.

Each word has ten features: its prefixes of length 3 to 7, the whole word, the previous word, the
next word, and its bigram with each neighbor. The first six are called stems. The first eight are
called simple features and can be looked up once per distinct word. A text boundary is treated as
a word.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placemill.llm.crf_training import NO_FEATURE
from placemill.llm.hashing import hash_strings
from placemill.llm.text import (
    HASH_BASE,
    TokenizedTexts,
    run_offsets,
    to_byte_buffer,
    code_points,
    run_indices,
    split_words,
    iter_text_windows,
)

_PREFIX_LENGTHS = range(3, 8)
# Index of the whole-word feature, and the total number of features per word.
WHOLE_WORD_INDEX = len(_PREFIX_LENGTHS)
FEATURES_PER_WORD = WHOLE_WORD_INDEX + 5

_BOUNDARY_HASH = 1
# Odd multipliers that give a word distinct hashes as a previous-word and a next-word feature.
_AS_PREVIOUS = 0x2545F4914F6CDD1D
_AS_NEXT = 0x5851F42D4C957F2D


class Passage(NamedTuple):
    """Words and their neighbors for a slice of texts, or for one window of a long text."""

    words: TokenizedTexts
    owners: np.ndarray  # text index of each word
    stems: (
        np.ndarray
    )  # stem hashes: one row per stem type, one column per vocabulary word
    wholes: (
        np.ndarray
    )  # whole-word hashes, then the text boundary and the window's two neighbors
    previous: np.ndarray  # index into ``wholes`` of each word's predecessor
    following: np.ndarray
    first_word: int  # word offset of the window
    first_char: int

    def simple_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashes of each simple feature, along with every word's index into them."""
        yield from ((row, self.words.codes) for row in self.stems)
        yield self.wholes * _AS_PREVIOUS, self.previous
        yield self.wholes * _AS_NEXT, self.following

    def having(self, feature_hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the words that have any of the given simple features."""
        stem_match = (lookup_hash_indexes(self.stems, feature_hashes) >= 0).any(axis=0)
        prev_match, next_match = (
            lookup_hash_indexes(
                np.outer([_AS_PREVIOUS, _AS_NEXT], self.wholes), feature_hashes
            )
            >= 0
        )
        mask = (
            stem_match[self.words.codes]
            | prev_match[self.previous]
            | next_match[self.following]
        )
        return np.flatnonzero(mask)

    def features(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return the feature matrix with one row per selected word."""
        simple = [
            hashes[codes[word_indexes]] for hashes, codes in self.simple_features()
        ]
        return np.column_stack(
            [
                *simple,
                *(simple[WHOLE_WORD_INDEX] + neighbor for neighbor in simple[-2:]),
            ]
        )

    def begins_run(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return a mask of the selected words that start a consecutive run within a text."""
        return np.diff(word_indexes + self.owners[word_indexes], prepend=-2) > 1


def iter_passages(texts: pa.Array, window_bytes: int) -> Iterator[Passage]:
    """Yield a passage for each window from :func:`iter_text_windows` that contains words.

    Two windows are held in memory at a time.
    """
    prev_hash, first_word = _BOUNDARY_HASH, 0
    for (words, first_char), next_window in pairwise(
        chain(_iter_word_windows(texts, window_bytes), [None])
    ):
        stems = _hash_stems(words.vocabulary)
        vocab_size = len(words.vocabulary)
        # The vocabulary is ordered by first occurrence, so entry 0 is the window's first word.
        next_hash = (
            hash_strings(next_window[0].vocabulary[:1])[0]
            if next_window
            else _BOUNDARY_HASH
        )
        offsets = np.unique(run_offsets(words.counts))
        prev_codes = np.roll(words.codes, 1)
        next_codes = np.roll(words.codes, -1)
        prev_codes[offsets[:-1]], next_codes[offsets[1:] - 1] = vocab_size, vocab_size
        prev_codes[0], next_codes[-1] = vocab_size + 1, vocab_size + 2
        word_hashes = np.append(stems[-1], [_BOUNDARY_HASH, prev_hash, next_hash])
        text_indexes = run_indices(words.counts)
        yield Passage(
            words,
            text_indexes,
            stems,
            word_hashes,
            prev_codes,
            next_codes,
            first_word,
            first_char,
        )
        prev_hash = word_hashes[words.codes[-1]]
        first_word = first_word + len(words.codes)


def lookup_hash_indexes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in ``known_hashes``, or -1 if absent, preserving the input shape."""
    indexes = pc.index_in(pa.array(hashes.ravel()), pa.array(known_hashes, pa.int64()))
    return indexes.fill_null(-1).to_numpy().reshape(hashes.shape)


def _iter_word_windows(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[TokenizedTexts, int]]:
    first_char = 0
    for window in iter_text_windows(texts, window_bytes):
        words = split_words(window)
        if len(words.codes):
            yield words, first_char
        first_char += pc.utf8_length(window[:1])[0].as_py()


def _hash_stems(vocabulary: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(vocabulary).to_numpy()
    codepoints = code_points(
        to_byte_buffer(vocabulary)[0].tobytes().decode() + " " * _PREFIX_LENGTHS[-1]
    )
    starts = run_offsets(lengths)[:-1]
    hashes = np.ones(len(lengths), np.uint64)
    rows = []
    for length in range(1, _PREFIX_LENGTHS.stop):
        hashes = hashes * HASH_BASE + codepoints[length - 1 :][starts]
        if length in _PREFIX_LENGTHS:
            rows.append(np.where(lengths >= length, hashes.view(np.int64), NO_FEATURE))
    return np.array([*rows, hash_strings(vocabulary)])
