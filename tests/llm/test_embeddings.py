"""Tests for near-duplicate detection on embeddings."""

import re

import numpy as np
import pytest

from placemill.llm.embeddings import find_similar_vectors
from tests.brute_force import components
from tests.helpers import recorded_plans, rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "spectrum, threshold, tile_bytes",
    [
        (np.ones(32), 0.9, 1 << 30),
        (0.7 ** np.arange(12), 0.97, 10_000),
        (np.ones(3), 0.999, 2_000),
    ],
)
def test_neighbor_counts_and_components_match_brute_force(
    table, spectrum, threshold, tile_bytes
):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(1500, len(spectrum))) * spectrum
    # Generate pairs on both sides of the threshold, and cluster a third of the rows around one vector.
    perturbed = noise[:500] + noise[500:1000] * np.sqrt(2 * (1 - threshold))
    vectors = np.vstack(
        [noise[:500], perturbed, noise[0] + noise[1000:] / 50, noise[:20]]
    )
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= threshold
    groups = components(range(len(normalized)), np.argwhere(adjacency).tolist())

    vectors_df = table(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert rows(find_similar_vectors(vectors_df, threshold, tile_bytes=tile_bytes)) == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            min(group),
            vec_id == min(group),
            len(group),
        )
        for vec_id, group in groups.items()
    ]


def test_threshold_uses_double_precision_at_any_magnitude(table, as_if_large):
    angle_inside = np.arccos(0.9 + 1e-12)
    angle_outside = -np.arccos(0.9 - 1e-12)
    vectors = [
        [1e200, 0.0],
        *(
            [1e-200 * np.cos(a), 1e-200 * np.sin(a)]
            for a in (angle_inside, angle_outside)
        ),
    ]
    result_df = find_similar_vectors(table(VECTOR_SCHEMA, enumerate(vectors)))
    assert [row[:3] for row in rows(result_df)] == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_single_plan_handles_all_dimensions_and_distributes_only_tile_ids(table):
    vectors = [
        [first, *[1.0] * extra_dims] for extra_dims in range(12) for first in (1.0, 1.1)
    ]
    vectors += [[1.0] * 5000, [2.0] * 5000]
    with recorded_plans() as plans:
        result_rows = rows(
            find_similar_vectors(table(VECTOR_SCHEMA, enumerate(vectors)))
        )
    assert [row[1:3] for row in result_rows] == [
        (1, vec_id // 2 * 2) for vec_id in range(26)
    ]
    (comparison_plan,) = [
        plan for plan in plans if re.search(r"MapInArrow.*links#", plan)
    ]
    assert "vector#" not in comparison_plan
