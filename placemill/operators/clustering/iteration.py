"""Clustering iterations on an in-memory histogram, flagging cells that need refinement.

In one dimension, an iteration needs two things from the data: the count and sum on each side of
every decision boundary, and the value nearest to each mean. Per-cell count, sum, min and max give
both exactly, unless a boundary or mean falls inside a cell. In that case the result is interpolated
and the cell is flagged in ``Cells.doubtful``. A fit that flags no cells is exact.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, fields

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that grouped fits can run this module on executors without the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class IterationStep:
    """The cluster sizes and updated centers from one iteration."""

    sizes: list[int]
    centers: list[float]
    converged: bool


@dataclass(frozen=True)
class FitResult:
    """The final centers in ascending order, their cluster sizes, and the iteration history."""

    centers: list[float]
    sizes: list[int]
    steps: list[IterationStep]
    exact_steps: int

    @property
    def converged(self) -> bool:
        """Whether no center moved by more than the tolerance in the last iteration."""
        return bool(self.steps) and self.steps[-1].converged


def decision_boundary(lower: float, upper: float) -> float:
    """Return the largest double that is at least as close to ``lower`` as to ``upper``.

    Distances are compared as doubles, so rounding can make this differ slightly from the midpoint.
    """
    left, right = lower, upper
    while left < (middle := left / 2 + right / 2) < right:
        if middle - lower <= upper - middle:
            left = middle
        else:
            right = middle
    return left


def decision_boundaries(centers: Sequence[float]) -> list[float]:
    """Return the :func:`decision_boundary` for each pair of adjacent centers."""
    return [
        decision_boundary(lower, upper) for lower, upper in zip(centers, centers[1:])
    ]


@dataclass(frozen=True)
class Cells:
    """Disjoint histogram bins in ascending order. ``low`` and ``high`` are observed values."""

    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    first_order: np.ndarray
    first_value: np.ndarray
    doubtful: np.ndarray

    @classmethod
    def from_table(cls, table) -> "Cells":
        """Build cells from an Arrow table with one column per statistic, in any row order."""
        table = table.sort_by("low")
        columns = [table[field.name].to_numpy() for field in fields(cls)[:-1]]
        return cls(*columns, np.zeros(len(table), dtype=bool))

    def __len__(self) -> int:
        return len(self.low)

    def members(self, centers: Sequence[float]) -> list["Cells"]:
        """Return each cluster's cells as views that share ``doubtful`` flags with this instance."""
        offsets = [
            0,
            *np.searchsorted(self.high, decision_boundaries(centers), side="right"),
            len(self),
        ]
        columns = [getattr(self, field.name) for field in fields(self)]
        return [
            Cells(*[column[a:b] for column in columns])
            for a, b in zip(offsets, offsets[1:])
        ]

    def seeds(self, k: int) -> list[float]:
        """Return up to the first ``k`` distinct values in row order, sorted ascending."""
        earliest = np.argsort(self.first_order, kind="stable")[:k]
        # Any of these cells except the k-th could contain another value early enough to be a seed.
        candidates = earliest[: k - 1]
        self.doubtful[candidates] |= self.low[candidates] < self.high[candidates]
        return sorted(self.first_value[earliest].tolist())

    def fit(self, centers: Sequence[float], tol: float, max_iter: int) -> FitResult:
        """Iterate until no center moves by more than ``tol``, or ``max_iter`` is reached."""
        centers, steps, exact_steps = list(centers), [], 0
        while centers and len(steps) < max_iter and not (steps and steps[-1].converged):
            clusters = self._clusters(centers)
            new_centers = [
                self._nearest_value(total / size, start, stop) if size else center
                for center, (size, total, start, stop) in zip(centers, clusters)
            ]
            converged = all(
                abs(new - old) <= tol for new, old in zip(new_centers, centers)
            )
            centers = sorted(new_centers)
            steps.append(
                IterationStep(
                    [int(cluster[0]) for cluster in clusters], centers, converged
                )
            )
            exact_steps += not self.doubtful.any()
        sizes = (
            [int(cluster[0]) for cluster in self._clusters(centers)] if centers else []
        )
        return FitResult(centers, sizes, steps, exact_steps)

    def to_split(self, radius: int) -> tuple[list[float], list[float]]:
        """Return the ranges to refine: flagged cells plus ``radius`` neighbors on each side.

        The next attempt follows a slightly different path, which usually stays within these ranges.
        """
        neighbors = np.flatnonzero(self.doubtful)[:, None] + np.arange(
            -radius, radius + 1
        )
        indexes = np.unique(neighbors.clip(0, len(self) - 1))
        indexes = indexes[self.low[indexes] < self.high[indexes]]
        return self.low[indexes].tolist(), self.high[indexes].tolist()

    def _clusters(
        self, centers: Sequence[float]
    ) -> list[tuple[float, float, int, int]]:
        """Return the member count, member sum and cell index range for each center."""
        splits = [
            (0, 0, 0.0),
            *map(self._cut, decision_boundaries(centers)),
            (len(self), 0, 0.0),
        ]
        return [
            (
                int(self.weight[start:stop].sum()) + (added_count - removed_count),
                float(self.total[start:stop].sum()) + (added_sum - removed_sum),
                start,
                stop + (added_count > 0),
            )
            for (start, removed_count, removed_sum), (
                stop,
                added_count,
                added_sum,
            ) in zip(splits, splits[1:])
        ]

    def _cut(self, boundary: float) -> tuple[int, float, float]:
        """Find the first cell that extends above ``boundary``.

        Returns its index and the estimated count and sum of its values up to the boundary.
        """
        index = int(self.high.searchsorted(boundary, side="right"))
        if index == len(self) or self.low[index] > boundary:
            return index, 0, 0.0
        self.doubtful[index] = True
        low = float(self.low[index])
        high = float(self.high[index])
        interior_count = (int(self.weight[index]) - 2) * (
            (boundary - low) / (high - low)
        )
        return (
            index,
            1 + interior_count,
            low + interior_count * (low / 2 + boundary / 2),
        )

    def _nearest_value(self, mean: float, start: int, stop: int) -> float:
        """Return the value nearest to ``mean`` in the cells from ``start`` to ``stop``."""
        index = min(max(int(self.high.searchsorted(mean)), start), stop - 1)
        low = float(self.low[index])
        high = float(self.high[index])
        if low < mean < high:
            self.doubtful[index] = True
            return mean
        if mean >= high:
            return high
        prev_high = float(self.high[index - 1]) if index > start else -np.inf
        return prev_high if mean - prev_high <= low - mean else low
