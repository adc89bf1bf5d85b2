"""Tests for product quantization and its adaptive distance bounds."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm import adaptive_bounds, queries, queries_sql
from placemill.llm.vector_codes import compress_vectors, decode_vector
from tests.comparison import assert_same_table, run_sql
from tests.helpers import rows
from tests.llm import brute_force, corpora

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def pairwise_distances(points, codebook):
    return np.sqrt(((points[:, None] - codebook) ** 2).sum(axis=2))


@given(st.integers(0, 999), st.integers(1, 40), st.sampled_from([2, 50, 10**6]))
def test_bounds_stay_valid_and_track_nearest_centroid(seed, num_centroids, max_abs):
    rng = np.random.default_rng(seed)
    points, codebook = (
        rng.integers(-max_abs, max_abs, (n, 3)) for n in (200, num_centroids)
    )
    b = adaptive_bounds.initial_list_length(num_centroids)
    step = adaptive_bounds.step_of(codebook)
    bounds = adaptive_bounds.search(points, codebook, b, step)
    for max_shift in (max_abs // 5 + 1, max_abs // 50 + 1, 0):
        moved = codebook + rng.integers(-max_shift, max_shift + 1, codebook.shape)
        b = max(b - 1, 0)
        bounds, _ = adaptive_bounds.update_bounds(
            points, bounds, codebook, moved, b, step
        )
        codebook = moved
        distances = pairwise_distances(points, moved)
        assert (bounds.entries[:, 0] == distances.argmin(axis=1)).all()
        assert (np.diff(bounds.lower.astype(int)) >= 0).all()
        for rank in range(b + 1):
            distances[np.arange(len(points)), bounds.entries[:, rank]] = np.inf
            assert (bounds.lower[:, rank] * step <= distances.min(axis=1)).all()


def test_small_centroid_shifts_reduce_search_depth_and_list_length():
    rng = np.random.default_rng(1)
    points = rng.integers(-100, 100, (2000, 4))
    codebook = points[:64]
    step = adaptive_bounds.step_of(points[:64])
    bounds = adaptive_bounds.search(points, codebook, 16, step)

    def get_depths(max_shift):
        moved = codebook + rng.integers(-max_shift, max_shift + 1, codebook.shape)
        return adaptive_bounds.update_bounds(points, bounds, codebook, moved, 16, step)[
            1
        ]

    assert get_depths(1).mean() < 1
    assert (
        adaptive_bounds.adapt_list_length(np.bincount(get_depths(1), minlength=18), 64)
        == 8
    )
    assert (
        adaptive_bounds.adapt_list_length(np.bincount(get_depths(50), minlength=18), 64)
        == 16
    )


@pytest.mark.parametrize("corpus", ["sample", "flooded"])
def test_compressed_embeddings_match_brute_force(request, spark, tmp_path, corpus):
    if corpus == "sample":
        folder = request.getfixturevalue("sample_corpus")
    else:
        request.getfixturevalue("as_if_large")
        vectors = np.random.default_rng(2).normal(0, 0.01, (300, 32))
        vectors[::3] = vectors[0]
        vectors = [None, [None] * 32, [np.nan] * 32, [np.inf] * 32, *vectors.tolist()]
        embeddings = [
            (n - 9, vector, n % 3 or None) for n, vector in enumerate(vectors)
        ]
        folder = corpora.write(tmp_path, {"embeddings": embeddings})
    ids, vectors, labels = zip(*sorted(brute_force.load_quantized_embeddings(folder)))
    codes, errors, codebooks = brute_force.product_quantize(vectors, 16, 64, 2)
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode())
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    assert rows(queries.compressed_embeddings(spark, folder)) == [
        (vec_id, code.hex(), error, error_by_label[label], digest.hexdigest())
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]


def test_compressed_embeddings_match_reference_sql(spark, sample_corpus):
    expected = run_sql(queries_sql.COMPRESSED_EMBEDDINGS, sample_corpus, ["embeddings"])
    assert_same_table(
        queries.compressed_embeddings(spark, sample_corpus).toArrow(), expected
    )


@pytest.mark.parametrize(
    "entries, rounds, largest",
    [(32, 7, 100), (256, 1, 10**8), (1, 0, 5), (8, 2, 2**62)],
)
def test_matches_brute_force_across_parameters_and_magnitudes(
    table, entries, rounds, largest
):
    vectors = np.random.default_rng(3).integers(-largest, largest, (400, 6)).tolist()
    codes, errors, codebooks = brute_force.product_quantize(vectors, 3, entries, rounds)
    result = compress_vectors(
        table(VECTOR_SCHEMA, enumerate(vectors)), 3, entries, rounds
    )
    assert result.codebooks.tolist() == codebooks
    assert rows(result.codes) == [
        (n, codes[n], min(errors[n], 2**63 - 1)) for n in range(400)
    ]


def test_encode_and_decode_handle_edge_case_rows(table):
    records = [
        (None, [1, 2, 3]),
        (1, [4, 5, 6]),
        (1, [4, 5, 6]),
        (2, None),
        (3, [None, 0, 0]),
    ]
    records += [(4, []), (5, [1] * 100_000)]
    codes, codebooks = compress_vectors(table(VECTOR_SCHEMA, records), parts=2)
    assert rows(codes.withColumn("decoded", decode_vector("code", codebooks))) == [
        (None, b"\2\2", 0, [1, 2, 3, 0]),
        *[(1, b"\0\0", 0, [4, 5, 6, 0])] * 2,
        (4, None, None, None),
        (5, None, None, None),
    ]
