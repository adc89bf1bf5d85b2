"""Vectorized XXH64 hashing of short byte ranges, without creating a Python object per range.

See Y. Collet, "xxHash fast digest algorithm".
"""

import numpy as np
import pyarrow as pa
import xxhash

from placemill.llm.text import to_byte_buffer

# The five XXH64 prime constants.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
# For inputs of at least this length, calling the xxhash library is faster.
_LONG_INPUT_BYTES = 96


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes as a signed integer."""
    data, offsets = to_byte_buffer(strings)
    return hash_ranges(data, offsets[:-1], offsets[1:]).view(np.int64)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start:stop]`` for each range."""
    padded = np.append(data, np.zeros(8, np.uint8))
    lane_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = stops - starts
    is_long = sizes >= _LONG_INPUT_BYTES
    sizes = np.where(is_long, 0, sizes)

    hashes = np.full(len(sizes), seed, np.uint64) + _P5
    active = np.flatnonzero(sizes >= _STRIPE_BYTES)
    hashes[active] = _hash_stripes(lane_view, starts[active], sizes[active], seed)
    hashes += sizes.astype(np.uint64)

    offsets = starts + (sizes & -_STRIPE_BYTES)
    remaining = sizes & (_STRIPE_BYTES - 1)
    for step in (0, 8, 16):
        active = np.flatnonzero(remaining >= step + 8)
        hashes[active] = (
            _rotate_left(
                hashes[active] ^ _xxh64_round(0, lane_view[offsets[active] + step]), 27
            )
            * _P1
            + _P4
        )
    active = np.flatnonzero(remaining & 4)
    half_lanes = lane_view[starts[active] + (sizes[active] & -8)] & np.uint64(
        0xFFFFFFFF
    )
    hashes[active] = _rotate_left(hashes[active] ^ half_lanes * _P1, 23) * _P2 + _P3
    offsets = starts + (sizes & -4)
    remaining = remaining & 3
    for step in range(3):
        active = np.flatnonzero(remaining > step)
        hashes[active] = (
            _rotate_left(
                hashes[active] ^ data[offsets[active] + step].astype(np.uint64) * _P5,
                11,
            )
            * _P1
        )

    for bits, prime in ((33, _P2), (29, _P3), (32, np.uint64(1))):
        hashes = (hashes ^ hashes >> np.uint64(bits)) * prime
    for i in np.flatnonzero(is_long):
        hashes[i] = xxhash.xxh64_intdigest(padded[starts[i] : stops[i]], seed)
    return hashes


def _hash_stripes(
    lane_view: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int
) -> np.ndarray:
    initial_state = [(int(_P1) + int(_P2)) % 2**64, _P2, 0, -int(_P1) % 2**64]
    accumulators = np.array(initial_state, np.uint64)[:, None] + np.full(
        len(sizes), seed, np.uint64
    )
    for step in range(0, _LONG_INPUT_BYTES - _STRIPE_BYTES, _STRIPE_BYTES):
        active = np.flatnonzero(sizes >= step + _STRIPE_BYTES)
        for lane, acc in enumerate(accumulators):
            acc[active] = _xxh64_round(
                acc[active], lane_view[starts[active] + step + 8 * lane]
            )
    hashes = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
    for acc in accumulators:
        hashes = (hashes ^ _xxh64_round(0, acc)) * _P1 + _P4
    return hashes


def _xxh64_round(acc: np.ndarray | int, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lanes * _P2, 31) * _P1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)
