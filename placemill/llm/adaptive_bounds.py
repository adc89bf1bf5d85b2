"""Nearest-centroid assignment for k-means with adaptive distance bounds, run within a task.

Each point stores its nearest centroid, the ``b`` next closest with ascending lower bounds on their
distances, and one outer bound for all remaining centroids. When the centroids move, the bounds are
reduced by the distance moved. The distance to the assigned centroid then determines how many
candidates in the list could be closer. Distances are computed only for those candidates, with a
fallback to a full search if the outer bound also fails.

Bounds are used only for pruning. Assignments use exact integer distances, and a bound equal to a
distance prunes nothing, so ties resolve to the lower index as in a full search.

See J. Drake and G. Hamerly, "Accelerated k-means with adaptive distance bounds", OPT 2012.
"""

from typing import NamedTuple

import numpy as np

from placemill.llm.text import run_indices, positions_in_runs
from placemill.llm.vectors import choose_exact_dtype

# Bounds are quantized to one byte: a number of steps, rounded down.
_MAX_QUANTIZED_BOUND = 255
# Safety margin, well above the rounding error of a square root.
_EPSILON = 1e-9
# Candidate lists are kept long enough to resolve this fraction of points without a full search.
_TARGET_COVERAGE = 0.99


class Bounds(NamedTuple):
    """Centroid indices and quantized lower bounds, each ``b + 1`` bytes per point."""

    entries: np.ndarray  # the nearest centroid, followed by the next closest candidates
    lower: (
        np.ndarray
    )  # the candidates' lower bounds, followed by the outer bound, in steps


def initial_list_length(num_centroids: int) -> int:
    """Return the initial ``b``: a quarter of the number of centroids."""
    return num_centroids // 4


def adapt_list_length(depth_counts: np.ndarray, num_centroids: int) -> int:
    """Return the next ``b`` from a histogram of search depths (0 to ``b``, then full searches).

    Rarely used list positions are dropped, down to an eighth of the number of centroids. The length
    is unchanged while many points still need a full search.
    """
    required_length = np.cumsum(depth_counts).searchsorted(
        _TARGET_COVERAGE * depth_counts.sum()
    )
    return int(min(max(required_length, num_centroids // 8), len(depth_counts) - 2))


def step_of(codebook: np.ndarray) -> float:
    """Return the quantization step, so that bounds span twice the median centroid distance."""
    distances = _distances(_pairwise_squared_distances(codebook, codebook))
    return (
        2 * float(np.median(distances[distances > 0])) / _MAX_QUANTIZED_BOUND
        if distances.any()
        else 1.0
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the exact row-wise squared distances between ``points`` and ``others``."""
    dtype = _select_exact_dtype(points, others)
    diffs = points.astype(dtype) - others.astype(dtype)
    return (diffs * diffs) @ np.ones(diffs.shape[1], dtype)


def search(points: np.ndarray, codebook: np.ndarray, b: int, step: float) -> Bounds:
    """Compute new bounds with a full search over all centroids."""
    sq_distances = _pairwise_squared_distances(points, codebook)
    nearest = sq_distances.argmin(axis=1)
    # The nearest centroid sorts first even in a tie, and a sentinel at infinity sorts last.
    distances = np.pad(
        _distances(sq_distances), [(0, 0), (0, 1)], constant_values=np.inf
    )
    distances[np.arange(len(points)), nearest] = -1
    closest = np.argsort(distances)[:, : b + 2]
    return _quantize_bounds(
        closest[:, :-1], np.take_along_axis(distances, closest[:, 1:], axis=1), step
    )


def update_bounds(
    points: np.ndarray,
    bounds: Bounds,
    old_codebook: np.ndarray,
    new_codebook: np.ndarray,
    b: int,
    step: float,
) -> tuple[Bounds, np.ndarray]:
    """Return the bounds after a codebook update, truncated to ``b``, and each point's search depth.

    The depth is the number of candidates evaluated, or ``b + 1`` after a full search.
    """
    # The first truncated entry's bound holds for all later ones, so it becomes the outer bound.
    entries = bounds.entries[:, : b + 1].astype(np.intp)
    lower = bounds.lower[:, : b + 1] * step
    shifts = _distances(squared_distances(old_codebook, new_codebook)) * (1 + _EPSILON)
    lower[:, :-1] -= shifts[entries[:, 1:]]
    lower[:, -1] -= shifts.max()
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]

    upper = _distances(squared_distances(points, new_codebook[entries[:, 0]])) * (
        1 + _EPSILON
    )
    depths = (lower <= upper[:, None]).sum(axis=1)
    to_refine = np.flatnonzero((depths > 0) & (depths <= b))
    if len(to_refine):
        refined = _refine_assignments(
            points[to_refine],
            entries[to_refine],
            lower[to_refine],
            depths[to_refine],
            new_codebook,
        )
        entries[to_refine], lower[to_refine] = refined

    updated = _quantize_bounds(entries, lower, step)
    needs_search = depths > b
    if needs_search.any():
        updated.entries[needs_search], updated.lower[needs_search] = search(
            points[needs_search], new_codebook, b, step
        )
    return updated, depths


def _refine_assignments(
    points: np.ndarray,
    entries: np.ndarray,
    lower: np.ndarray,
    depths: np.ndarray,
    codebook: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate each point's centroid and its first ``depths`` candidates, then re-sort its list."""
    rows = run_indices(depths + 1)
    positions = positions_in_runs(depths + 1)
    candidates = entries[rows, positions]
    run_starts = np.flatnonzero(positions == 0)
    sq_distances = squared_distances(points[rows], codebook[candidates])
    is_min = sq_distances == np.minimum.reduceat(sq_distances, run_starts)[rows]
    nearest = np.minimum.reduceat(
        np.where(is_min, candidates, len(codebook)), run_starts
    )

    outer_bound = lower[:, -1:]
    entry_bounds = np.roll(lower, 1, axis=1)
    entry_bounds[rows, positions] = np.where(
        candidates == nearest[rows], -np.inf, _distances(sq_distances)
    )
    order = np.argsort(entry_bounds)
    candidate_bounds = np.minimum(
        np.take_along_axis(entry_bounds, order[:, 1:], axis=1), outer_bound
    )
    return np.take_along_axis(entries, order, axis=1), np.hstack(
        [candidate_bounds, outer_bound]
    )


def _quantize_bounds(entries: np.ndarray, lower: np.ndarray, step: float) -> Bounds:
    quantized = np.clip(lower * ((1 - _EPSILON) / step), 0, _MAX_QUANTIZED_BOUND)
    return Bounds(entries.astype(np.uint8), quantized.astype(np.uint8))


def _pairwise_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    dtype = _select_exact_dtype(points, codebook)
    points = points.astype(dtype)
    codebook = codebook.astype(dtype)
    sq_norm_sums = (points * points).sum(axis=1)[:, None] + (codebook * codebook).sum(
        axis=1
    )
    return sq_norm_sums - points @ (2 * codebook.T)


def _select_exact_dtype(*matrices: np.ndarray) -> type:
    max_abs = max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    return choose_exact_dtype(4 * max_abs**2 * matrices[0].shape[1])


def _distances(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_distances.astype(np.float64))
