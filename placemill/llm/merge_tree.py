"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Each leaf stores the rank of the token pair starting at its position, with the position in the low
bits. Each internal node stores the minimum of its children, so the root is the leftmost pair with
the lowest rank. A merge updates three leaves: the left token, the right token it removes, and the
preceding active token. A word of ``n`` bytes takes ``O(n log n)`` time.

Words of similar length are merged in vectorized batches, with one tree per word. When a batch is
too small to benefit, as with very long words, they are merged one at a time.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from placemill.llm.text import run_offsets

_NO_RANK = (1 << 30) - 1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_TOKEN = -1

# Total leaves across the trees in a vectorized batch, sized to fit the CPU cache.
_VECTORIZED_BATCH_LEAVES = 1 << 16
_MIN_VECTORIZED_WORDS = 16


class Merges(NamedTuple):
    """BPE merge rules by token pair. Both arrays end with a sentinel for pairs without a rule."""

    pairs: pd.Index
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int, int]]) -> "Merges":
        """Build from (left token, right token, rank, merged token) tuples."""
        left, right, ranks, results = np.array(rules, np.int64).reshape(-1, 4).T
        pairs = pd.Index(_encode_pair(left, right))
        return cls(pairs, np.append(ranks, _NO_RANK), np.append(results, _NO_TOKEN))


def merge_words(tokens: np.ndarray, sizes: np.ndarray, merges: Merges) -> np.ndarray:
    """Apply merges within each word, given the concatenated byte ``tokens`` and word ``sizes``.

    Each output token is stored at the position of its first byte. All other positions hold -1.
    """
    merged, starts = tokens.copy(), run_offsets(sizes)
    widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    for width in np.unique(widths[widths > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(1, _VECTORIZED_BATCH_LEAVES // width)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            if len(batch) < _MIN_VECTORIZED_WORDS:
                for word_slice in map(slice, starts[batch], starts[batch + 1]):
                    merged[word_slice] = _merge_word(
                        tokens[word_slice].tolist(), width, merges
                    )
                continue
            token_mask = np.arange(width + 2) < sizes[batch, None]
            positions = (starts[batch, None] + np.arange(width + 2))[token_mask]
            padded_words = np.full(token_mask.shape, _NO_TOKEN, np.int64)
            padded_words[token_mask] = tokens[positions]
            merged[positions] = _merge_vectorized(padded_words, width, merges)[
                token_mask
            ]
    return merged


def _encode_pair(left, right):
    """Pack two tokens into one integer, which is negative if either token is missing."""
    return left << 32 | right


def _merge_word(word: list[int], width: int, merges: Merges) -> list[int]:
    tokens = [*word, _NO_TOKEN]
    tree = [_NO_PAIR] * (2 * width)
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    results = [_NO_TOKEN] * len(word)

    def update_leaf(position: int) -> None:
        pair = _encode_pair(tokens[position], tokens[next_pos[position]])
        rule_id = merges.pairs.get_loc(pair) if pair in merges.pairs else -1
        results[position], node = int(merges.results[rule_id]), width + position
        min_key = int(merges.ranks[rule_id]) << _POSITION_BITS | position
        while node and tree[node] != min_key:
            tree[node], min_key, node = min_key, min(min_key, tree[node ^ 1]), node >> 1

    for position in range(len(word)):
        update_leaf(position)
    while tree[1] < _NO_PAIR:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = results[left], _NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, left, max(prev_pos[left], 0)):
            update_leaf(position)
    return tokens[:-1]


def _merge_vectorized(
    padded_words: np.ndarray, width: int, merges: Merges
) -> np.ndarray:
    """Vectorized :func:`_merge_word`, one word per row. Rows end in at least two ``_NO_TOKEN``."""
    num_words, stride = padded_words.shape
    tokens = padded_words.ravel()
    prev_pos = np.arange(-1, tokens.size - 1)
    next_pos = np.arange(1, tokens.size + 1)
    rule_ids = merges.pairs.get_indexer(_encode_pair(tokens, np.roll(tokens, -1)))

    trees = np.empty((num_words, 2 * width), np.int64)
    ranks = merges.ranks[rule_ids].reshape(num_words, stride)[:, :width]
    trees[:, width:] = ranks << _POSITION_BITS | np.arange(width)
    for level in (width >> depth for depth in range(1, width.bit_length())):
        children = trees[:, 2 * level : 4 * level]
        trees[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    nodes = trees.ravel()

    def update_leaves(rows: np.ndarray, flat_pos: np.ndarray) -> None:
        rule_ids[flat_pos] = new_rule_ids = merges.pairs.get_indexer(
            _encode_pair(tokens[flat_pos], tokens[next_pos[flat_pos]])
        )
        tree_offset = rows * (2 * width)
        position = flat_pos - rows * stride
        node = width + position
        min_key = merges.ranks[new_rule_ids] << _POSITION_BITS | position
        for _ in range(1, width.bit_length()):
            index = tree_offset + node
            nodes[index], min_key, node = (
                min_key,
                np.minimum(min_key, nodes[index ^ 1]),
                node >> 1,
            )
        nodes[tree_offset + 1] = min_key

    active_rows = np.arange(num_words)
    while len(active_rows := active_rows[trees[active_rows, 1] < _NO_PAIR]):
        row_starts = active_rows * stride
        left = row_starts + (trees[active_rows, 1] & _POSITION_MASK)
        right = next_pos[left]
        tokens[left], tokens[right] = merges.results[rule_ids[left]], _NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for flat_pos in (right, left, np.maximum(prev_pos[left], row_starts)):
            update_leaves(active_rows, flat_pos)
    return tokens.reshape(num_words, stride)
