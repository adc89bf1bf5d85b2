"""Task-local top-k inner product search over vectors bucketed by norm.

For a query ``q`` with current k-th best score ``t``, a bucket with maximum norm ``l`` can improve
the result only at a cosine similarity of at least ``t / (|q| l)``, the query's local threshold.

- If the threshold exceeds 1, the bucket and all buckets with smaller norms are skipped.
- If it is high, the query's largest coordinates restrict candidates to narrow ranges, which are
  looked up in the bucket's sorted coordinate lists.
- Otherwise, only vectors whose norm is too small are pruned.

The remaining candidates are verified by computing their exact integer inner product.

See C. Teflioudi, R. Gemulla and O. Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", SIGMOD 2015.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from placemill.llm.text import run_indices, positions_in_runs
from placemill.llm.vectors import to_int64_saturating, choose_exact_dtype

# A bucket ends when the norm drops below this fraction of its maximum, subject to the row limits.
_BUCKET_NORM_RATIO = 0.9
_MIN_BUCKET_ROWS, _MAX_BUCKET_ROWS = 64, 1024
# Queries scored against a bucket at a time, sized so that their products fit the CPU cache.
_QUERIES_PER_BLOCK = 256

_FOCUS_COORDINATES = 3
# Below this local threshold, the coordinate ranges are too wide for pruning to pay off.
_MIN_COORDINATE_COSINE = 0.75
# Approximate cost of scoring a pair individually, relative to within a matrix multiplication.
_PAIR_COST = 8
# Tolerance, well above the rounding error of norms and cosines.
_EPSILON = 1e-9

_INT64_INFO = np.iinfo(np.int64)


class Vectors(NamedTuple):
    """Integer vectors with their ids and Euclidean norms."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    def take(self, rows: slice | np.ndarray) -> "Vectors":
        """Return the selected rows."""
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        """Return unit-normalized rows. An integer vector with norm below 1 is zero and stays zero."""
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


class TopKInnerProducts:
    """Tracks the top ``k`` matches for each query among the vectors searched so far.

    ``verified`` counts the inner products computed after pruning, by pruning strategy.
    """

    def __init__(self, queries: Vectors, k: int):
        self.queries = queries
        self.k = k
        self.verified = Counter()
        self._scores = np.full((len(queries.ids), k), _INT64_INFO.min)
        self._ids = np.full_like(self._scores, _INT64_INFO.max)
        self._counts = np.zeros(len(queries.ids), np.int64)

    def open_queries(self, max_norm: float) -> np.ndarray:
        """Return the query rows whose top k a vector with norm up to ``max_norm`` could enter."""
        return np.flatnonzero(
            self.queries.lengths * max_norm * (1 + _EPSILON) >= self._scores[:, -1]
        )

    def search(self, vectors: Vectors) -> None:
        """Update the top-k lists from ``vectors``, which must be sorted by descending norm."""
        for bucket in _split_into_norm_buckets(vectors):
            query_rows = self.open_queries(bucket.lengths[0])
            if not len(query_rows):
                return
            # Batch queries with similar thresholds, since they scan similar parts of the bucket.
            query_rows = query_rows[np.argsort(self._least_lengths(query_rows))]
            for start in range(0, len(query_rows), _QUERIES_PER_BLOCK):
                self._search_bucket(
                    query_rows[start : start + _QUERIES_PER_BLOCK], bucket
                )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row, id and score of each match, best first within each query."""
        rows = run_indices(self._counts)
        ranks = positions_in_runs(self._counts)
        return rows, self._ids[rows, ranks], self._scores[rows, ranks]

    def _least_lengths(self, query_rows: np.ndarray) -> np.ndarray:
        """Return the minimum norm a vector needs to reach each query's k-th best score."""
        return (
            self._scores[query_rows, -1]
            / np.maximum(self.queries.lengths[query_rows], 1)
            * (1 - _EPSILON)
        )

    def _search_bucket(self, query_rows: np.ndarray, bucket: Vectors) -> None:
        min_norms = self._least_lengths(query_rows)
        candidate_counts = np.searchsorted(-bucket.lengths, -min_norms, "right")
        min_cosines = min_norms / max(bucket.lengths[0], 1)
        use_norm_pruning = min_cosines < _MIN_COORDINATE_COSINE
        if not use_norm_pruning.all():
            selective = np.flatnonzero(~use_norm_pruning)
            directions = self.queries.take(query_rows[selective]).directions()
            budgets = candidate_counts[selective] // _PAIR_COST
            within_budget, rows, columns = _prune_by_coordinate_ranges(
                directions, min_cosines[selective], bucket, budgets
            )
            self._verify_pairs(query_rows[selective[rows]], bucket, columns)
            use_norm_pruning[selective] = ~within_budget
        if prefix_size := candidate_counts[use_norm_pruning].max(initial=0):
            self._verify_all(
                query_rows[use_norm_pruning], bucket.take(slice(prefix_size))
            )

    def _verify_all(self, query_rows: np.ndarray, vectors: Vectors) -> None:
        queries = self.queries.take(query_rows)
        dtype = choose_exact_dtype(queries.lengths.max() * vectors.lengths[0])
        products = queries.matrix.astype(dtype) @ vectors.matrix.astype(dtype).T
        self.verified["length"] += products.size
        has_candidate = (
            to_int64_saturating(products.max(axis=1)) >= self._scores[query_rows, -1]
        )
        query_rows = query_rows[has_candidate]
        products = to_int64_saturating(products[has_candidate])
        thresholds = self._scores[query_rows, -1:]
        # A query with fewer than k matches has no threshold yet, so derive one from these products.
        if len(vectors.ids) > self.k and (self._counts[query_rows] < self.k).any():
            non_self_products = np.where(
                vectors.ids == queries.ids[has_candidate, None],
                _INT64_INFO.min,
                products,
            )
            thresholds = np.maximum(
                thresholds, np.partition(non_self_products, -self.k)[:, -self.k, None]
            )
        rows, columns = np.divmod(
            np.flatnonzero(products >= thresholds), len(vectors.ids)
        )
        self._admit(query_rows[rows], vectors.ids[columns], products[rows, columns])

    def _verify_pairs(
        self, query_rows: np.ndarray, bucket: Vectors, columns: np.ndarray
    ) -> None:
        dtype = choose_exact_dtype(
            self.queries.lengths[query_rows].max(initial=0) * bucket.lengths[0]
        )
        products = np.empty(len(query_rows), dtype)
        for start in range(0, len(query_rows), _MAX_BUCKET_ROWS):
            block = slice(start, start + _MAX_BUCKET_ROWS)
            queries = self.queries.matrix[query_rows[block]]
            candidates = bucket.matrix[columns[block]]
            products[block] = (queries.astype(dtype) * candidates.astype(dtype)).sum(
                axis=1
            )
        self.verified["coordinate"] += len(products)
        self._admit(query_rows, bucket.ids[columns], to_int64_saturating(products))

    def _admit(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge matches into the top-k lists, ordered by descending score and then ascending id."""
        kth_scores = self._scores[rows, -1]
        qualifies = (scores > kth_scores) | (scores == kth_scores) & (
            ids <= self._ids[rows, -1]
        )
        qualifies &= ids != self.queries.ids[rows]
        updated_rows, added_counts = np.unique(rows[qualifies], return_counts=True)
        existing = updated_rows[
            run_indices(self._counts[updated_rows])
        ], positions_in_runs(self._counts[updated_rows])
        rows = np.concatenate([existing[0], rows[qualifies]])
        ids = np.concatenate([self._ids[existing], ids[qualifies]])
        scores = np.concatenate([self._scores[existing], scores[qualifies]])

        ranks = positions_in_runs(self._counts[updated_rows] + added_counts)
        top_k = np.lexsort((ids, ~scores, rows))[ranks < self.k]
        ranks = ranks[ranks < self.k]
        self._ids[rows[top_k], ranks], self._scores[rows[top_k], ranks] = (
            ids[top_k],
            scores[top_k],
        )
        self._counts[updated_rows] = np.minimum(
            self._counts[updated_rows] + added_counts, self.k
        )


def _split_into_norm_buckets(vectors: Vectors) -> Iterator[Vectors]:
    negated_norms, start = -vectors.lengths, 0
    while start < len(negated_norms):
        num_similar = (
            negated_norms.searchsorted(
                negated_norms[start] * _BUCKET_NORM_RATIO, "right"
            )
            - start
        )
        stop = start + min(max(num_similar, _MIN_BUCKET_ROWS), _MAX_BUCKET_ROWS)
        yield vectors.take(slice(start, stop))
        start = stop


def _prune_by_coordinate_ranges(
    directions: np.ndarray,
    min_cosines: np.ndarray,
    bucket: Vectors,
    budgets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of queries with a range within budget, and their pairs that lie in all ranges.

    A candidate's angle to an axis differs from the query's by at most the angle between the two.
    """
    focus_axes = np.argsort(-np.abs(directions))[:, :_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(directions, focus_axes, axis=1), -1, 1)
    )
    max_angles = np.arccos(np.minimum(min_cosines, 1) - _EPSILON)[:, None]
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _EPSILON
    high = np.cos(np.maximum(axis_angles - max_angles, 0)) + _EPSILON

    # Concatenate the sorted lists of the axes in use, offsetting each so their values don't overlap.
    axes, list_ids = np.unique(focus_axes, return_inverse=True)
    list_ids = list_ids.reshape(focus_axes.shape)
    coordinates = bucket.directions().T[axes]
    sort_indices = np.argsort(coordinates)
    keys = (
        np.take_along_axis(coordinates, sort_indices, axis=1)
        + 4 * np.arange(len(axes))[:, None]
    )
    starts = keys.ravel().searchsorted(low + 4 * list_ids)
    sizes = keys.ravel().searchsorted(high + 4 * list_ids, "right") - starts

    narrowest = np.arange(len(focus_axes)), sizes.argmin(axis=1)
    within_budget = sizes[narrowest] <= budgets
    counts = sizes[narrowest] * within_budget
    rows = run_indices(counts)
    columns = sort_indices.ravel()[starts[narrowest][rows] + positions_in_runs(counts)]
    candidate_coords = coordinates[list_ids[rows], columns[:, None]]
    in_range = ((low[rows] <= candidate_coords) & (candidate_coords <= high[rows])).all(
        axis=1
    )
    return within_budget, rows[in_range], columns[in_range]
