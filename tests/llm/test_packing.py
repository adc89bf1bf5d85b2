"""Tests for document chunking and sequence packing."""

import random
from collections import defaultdict
from itertools import accumulate, chain
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import queries
from placemill.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from placemill.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.helpers import sort_nulls_first, rows
from tests.llm.brute_force import (
    load_documents,
    min_bin_count,
    pack_token_ids,
    unpack_token_ids,
)

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def collect_validated_sequences(packed, capacity):
    """Group pieces by sequence, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return list(sequences.values())


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=9),
    st.sampled_from([30, 31]),
)
def test_unbounded_search_is_optimal(sizes, capacity):
    bins = complete_bins(sizes, capacity, max_steps=10**9)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= capacity for items in bins
    )
    assert len(bins) == min_bin_count(sizes, capacity)


def test_search_finds_perfect_packings_that_best_fit_misses():
    rng, bins_saved = random.Random(1), 0
    for _ in range(30):
        pairs = [(rng.randint(26, 40), rng.randint(26, 34)) for _ in range(8)]
        sizes = [size for a, b in pairs for size in (a, b, 100 - a - b)]
        assert len(complete_bins(sizes, 100, 10**6)) == lower_bound(sizes, 100) == 8
        assert complete_bins(sizes, 100, 0) == best_fit_decreasing(sizes, 100)
        bins_saved += len(best_fit_decreasing(sizes, 100)) - 8
    assert bins_saved > 20


def test_handles_thousands_of_items_per_bin():
    sizes = [5000, 4000, 4000, 3000, 2000, 2000] * 4 + [3] * 20_000
    assert sorted(chain(*complete_bins(sizes, 10_000, 10**5))) == sorted(sizes)


@pytest.mark.parametrize("corpus", ["sample_corpus", "awkward_corpus"])
def test_packs_each_token_once_and_no_worse_than_best_fit(
    request, spark, library_ids, corpus
):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in load_documents(corpus_dir):
        ids = [*library_ids(text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    crc32(pack_token_ids(ids[start:end])),
                )
            )
    packed = queries.packed_pieces(spark, corpus_dir).collect()
    assert sort_nulls_first(piece[:5] for piece in packed) == sort_nulls_first(expected)
    best_fit = best_fit_decreasing([piece.length for piece in packed], 1024)
    assert len(collect_validated_sequences(packed, 1024)) <= len(best_fit)


def test_sharding_splits_duplicate_pieces_and_is_independent_of_partitioning(
    table, as_if_large
):
    rng = random.Random(2)
    pieces = [(doc_id, 0, rng.randint(1, 64)) for doc_id in range(2000)] + [
        (None, 0, 9)
    ] * 1000

    def run_packing(num_partitions):
        packed = pack_pieces(
            table(PIECE_SCHEMA, pieces).repartition(num_partitions),
            64,
            shard_pieces=500,
        )
        sequences = collect_validated_sequences(packed.collect(), 64)
        return sorted(str([piece[:3] for piece in sequence]) for sequence in sequences)

    sequences = run_packing(1)
    assert sequences == run_packing(5)
    assert len(sequences) <= lower_bound([length for _, _, length in pieces], 64) * 1.02


def test_pieces_with_invalid_length_are_left_unassigned(table):
    pieces = table(
        f"{PIECE_SCHEMA}, offset string", [(1, 0, n, "old") for n in (None, 0, 8, 9)]
    )
    assert [row[-1] for row in rows(pack_pieces(pieces, 8))] == [None, None, 0, None]


def test_assembled_sequences_contain_token_ids(texts, packing_vocabulary):
    pieces = chunk_documents(
        texts(["a b c d e", None, "a b c"]), packing_vocabulary, 4, end_id=7
    )
    sequences = assemble_sequences(pack_pieces(pieces, 4)).collect()
    assert sorted(
        (unpack_token_ids(row.ids), row["keys"], row.offsets) for row in sequences
    ) == [
        ([64, 275, 7], [0, 1], [0, 2]),
        ([64, 275, 269, 7], [2], [0]),
        ([269, 288, 304, 7], [0], [0]),
    ]
