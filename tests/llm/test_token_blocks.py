"""Tests for integer compression and dictionary encoding of keys in token blocks."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm.token_blocks import compress, distinct, decompress

LONGS = st.integers(-(2**63), 2**63 - 1)
KEYS = st.lists(LONGS) | st.integers(0, 63).flatmap(
    lambda n: st.lists(st.integers(0, 2**n - 1))
)


@given(KEYS)
def test_compression_round_trips_integers_of_any_width(values):
    assert decompress(compress(np.array(values, np.int64))).tolist() == values


@given(KEYS)
def test_distinct_returns_sorted_keys_and_inverse_indices(keys):
    keys = keys + keys[::2]
    unique_keys, codes = distinct(np.array(keys, np.int64))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[codes].tolist() == keys
    )


def test_distinct_around_bit_width_limit_for_packing_key_with_index():
    for bits in range(55, 64):
        keys = [2**bits - 1, 0, 2**bits - 2, 2**bits - 1, 1]
        unique_keys, codes = distinct(np.array(keys, np.int64))
        assert (
            unique_keys.tolist() == sorted(set(keys))
            and unique_keys[codes].tolist() == keys
        )
