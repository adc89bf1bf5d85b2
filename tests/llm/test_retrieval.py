"""Tests for exact maximum inner product search."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placemill.llm.norm_buckets import TopKInnerProducts, Vectors
from placemill.llm.retrieval import top_inner_products
from placemill.llm.vectors import quantize
from tests.helpers import executed_plan, rows
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
INT64_MAX = 2**63 - 1


def search(matrix: np.ndarray, every: int, k: int) -> TopKInnerProducts:
    """Query the matrix with a strided subset of its rows and assert the top k match brute force."""
    vectors = Vectors(np.arange(len(matrix)), matrix, np.linalg.norm(matrix, axis=1))
    top_k = TopKInnerProducts(vectors.take(slice(None, None, every)), k)
    top_k.search(vectors.take(np.argsort(-vectors.lengths)))
    records = list(enumerate(matrix.tolist()))
    expected = brute_force.top_k_inner_products(records, records[::every], k)
    actual = [(row * every, key, score) for row, key, score in zip(*top_k.matches())]
    assert actual == [(query_id, key, score) for query_id, _, key, score in expected]
    return top_k


@given(st.integers(0, 999), st.integers(1, 4), st.sampled_from([1, 3, 4000, 2**30]))
def test_ties_zeros_and_large_products_match_brute_force(seed, dimensions, max_value):
    rng = np.random.default_rng(seed)
    count = rng.integers(1, 400)
    search(
        rng.integers(-max_value, max_value + 1, (count, dimensions)),
        20,
        rng.integers(1, 8),
    )


def test_smallest_norms_rank_first_when_all_products_are_negative():
    search(
        np.array([[-1, -1], *[[size, 1] for size in range(1, 300)]]), every=1000, k=3
    )


def test_prunes_vectors_with_small_norms():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 16)) * rng.lognormal(5, 1, (4000, 1))
    assert (
        search(matrix.astype(np.int64), every=100, k=5).verified.total()
        < 0.1 * 40 * 4000
    )


def test_high_local_thresholds_prune_by_coordinates():
    directions = np.random.default_rng(2).normal(size=(8000, 3))
    matrix = 1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    verified = search(matrix.astype(np.int64), every=200, k=5).verified
    assert verified["coordinate"] > 0 and verified.total() < 0.25 * 40 * 8000


def test_tiled_search_with_many_duplicates_matches_brute_force(table, as_if_large):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(900, 6)) * rng.lognormal(3, 1, (900, 1))).astype(
        np.int64
    )
    matrix[::3] = matrix.max(axis=0)
    records = list(enumerate(matrix.tolist(), start=-450))
    input_dfs = (table(VECTOR_SCHEMA, data) for data in (records, records[::7]))
    result = top_inner_products(*input_dfs, k=4, tile_bytes=5000)
    assert rows(result) == brute_force.top_k_inner_products(records, records[::7], 4)
    assert "vector#" not in executed_plan(result)


def test_handles_edge_case_rows(table):
    records = [
        (1, [2]),
        (1, [3]),
        (2, [5]),
        (2, [5]),
        (None, [9]),
        (3, None),
        (4, [None]),
    ]
    records += [
        (5, []),
        (6, []),
        (7, [1] * 100_000),
        (8, [INT64_MAX] * 2),
        (INT64_MAX, [-INT64_MAX] * 2),
    ]
    vectors = table(VECTOR_SCHEMA, records)
    assert rows(
        top_inner_products(vectors, vectors.filter("vec_id IS DISTINCT FROM 1"))
    ) == [
        *[(2, 1, 1, 15)] * 2,
        *[(2, 2, 1, 10)] * 2,
        (5, 1, 6, 0),
        (6, 1, 5, 0),
        (8, 1, INT64_MAX, -INT64_MAX - 1),
        (INT64_MAX, 1, 8, -INT64_MAX - 1),
    ]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(table):
    embeddings = [
        [-0.001, 0.999, -0.0],
        [1e308, -1e308],
        [],
        None,
        [None],
        [np.nan],
        [1.0, -np.inf],
    ]
    doubles = table("vec_id bigint, embedding array<double>", enumerate(embeddings))
    quantized = [
        vector for _, vector in rows(doubles.select("vec_id", quantize("embedding")))
    ]
    assert quantized == [[-1, 255, 0], [INT64_MAX, -INT64_MAX - 1], [], *[None] * 4]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(doubles, doubles)
