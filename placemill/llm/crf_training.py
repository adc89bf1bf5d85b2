"""L-BFGS training of a conditional random field (CRF) on a DataFrame of tagged sequences.

Each iteration is one Spark job that runs forward-backward over all sequences and aggregates the
loss and its gradient. Only the weights and those aggregates pass through the driver.

See J. Nocedal and S. Wright, "Numerical Optimization", chapter 7.
"""

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, explode, expr

from placemill.llm.crf import compute_nll_terms
from placemill.llm.text import positions_in_runs
from placemill.operators.small_tables import checkpoint_and_measure

# A row is a sequence with a fixed number of feature hashes per tag; ``n`` is its occurrence count.
CHAIN_SCHEMA = "features array<long>, tags array<tinyint>, n long"
NO_FEATURE = 0

# The base L2 penalty for all weights, and the coefficient of the extra penalty on rare features.
_LEAST_PENALTY, _RARITY_PENALTY = 0.02, 0.1
_TASK_BYTES = 64 << 20
_LBFGS_HISTORY_SIZE = 10
# Maximum change to any weight in one iteration.
_MAX_STEP_SIZE = 1.0


class CrfModel(NamedTuple):
    """Sorted feature hashes, and their weights followed by the bias and the coupling."""

    features: np.ndarray
    weights: np.ndarray

    @property
    def coupling(self) -> float:
        """The transition score added when two adjacent tokens both have tag 1."""
        return self.weights[-1]

    def locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token and feature index of each known hash, given a row of hashes per token."""
        indices = self.features.searchsorted(hashes) % len(self.features)
        is_known = self.features[indices] == hashes
        return np.nonzero(is_known)[0], indices[is_known]

    def emissions(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's emission score: the sum of its feature weights plus the bias."""
        token_indices, feature_indices = self.locate(hashes)
        return (
            np.bincount(token_indices, self.weights[feature_indices], len(hashes))
            + self.weights[-2]
        )


def fit_crf(sequences: DataFrame, tolerance: float, max_steps: int) -> CrfModel:
    """Fit a CRF on all features in the sequences by maximizing the L2-regularized likelihood.

    The rarer a feature is relative to the count of tag 1, the more its weight is penalized.
    Otherwise features that occur once would overfit the outliers and leave the remaining weights
    overconfident. Training stops once an iteration improves the loss by less than ``tolerance``
    times the loss, or after ``max_steps``.
    """
    tag_counts = Observation()
    deduplicated = sequences.groupBy("features", "tags").agg(F.sum("n").alias("n"))
    count_exprs = (
        expr(f"1 + sum(n * size(filter(tags, tag -> tag = {k}))) AS n{k}")
        for k in (0, 1)
    )
    deduplicated = checkpoint_and_measure(
        deduplicated.observe(tag_counts, *count_exprs)
    )
    sequences = deduplicated.table.coalesce(
        1 + deduplicated.size_in_bytes // _TASK_BYTES
    )
    feature_counts = sequences.select(
        explode(array_remove("features", NO_FEATURE)).alias("feature"), "n"
    )
    feature_counts = (
        feature_counts.groupBy("feature").sum("n").toArrow().sort_by("feature")
    )
    features, counts = (column.to_numpy() for column in feature_counts.columns)
    counts = np.append(counts, [tag_counts.get["n1"]] * 2)
    penalties = (
        _LEAST_PENALTY + _RARITY_PENALTY * np.sqrt(tag_counts.get["n1"] - 1) / counts
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(sequences, CrfModel(features, weights))
        return loss + penalties @ weights**2 / 2, gradient + penalties * weights

    initial_weights = np.append(
        np.zeros(len(features)),
        [np.log(tag_counts.get["n1"] / tag_counts.get["n0"]), 0],
    )
    # The loss has higher curvature for frequent features, so precondition them to take smaller steps.
    return CrfModel(
        features,
        _minimize(objective, initial_weights, counts**-0.5, tolerance, max_steps),
    )


def loss_and_gradient(
    sequences: DataFrame, field: CrfModel
) -> tuple[float, np.ndarray]:
    """Return the total negative log-likelihood and its gradient with respect to the weights."""
    partial_sums = sequences.mapInArrow(
        partial(_compute_partial_sums, field=field), "cell long, amount double"
    )
    indices, values = partial_sums.groupBy("cell").sum("amount").toArrow().columns
    sums = np.bincount(indices.to_numpy(), values.to_numpy(), len(field.weights) + 1)
    return sums[-1], sums[:-1]


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], field: CrfModel
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(len(field.weights) + 1)
    for batch in filter(len, batches):
        hashes, tags = (
            batch[name].flatten().to_numpy() for name in ("features", "tags")
        )
        hashes = hashes.reshape(len(tags), -1)
        lengths = pc.list_value_length(batch["tags"]).to_numpy()
        terms = compute_nll_terms(
            field.emissions(hashes),
            positions_in_runs(lengths) == 0,
            field.coupling,
            tags,
        )
        losses, emission_grads, coupling_grads = terms * np.repeat(
            batch["n"].to_numpy(), lengths
        )
        token_indices, feature_indices = field.locate(hashes)
        np.add.at(sums, feature_indices, emission_grads[token_indices])
        sums[-3:] += emission_grads.sum(), coupling_grads.sum(), losses.sum()
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch({"cell": nonzero_indices, "amount": sums[nonzero_indices]})


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    (loss, gradient), history, step_size = (
        objective(weights),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, preconditioner, history)
        step *= step_size * _MAX_STEP_SIZE / max(np.abs(step).max(), _MAX_STEP_SIZE)
        new_loss, new_gradient = objective(weights + step)
        if new_loss > loss:
            step_size /= 3
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        has_converged = step_size == 1 and loss - new_loss <= tolerance * new_loss
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
        if has_converged:
            break
    return weights


def _lbfgs_direction(
    gradient: np.ndarray, preconditioner: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= preconditioner
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
