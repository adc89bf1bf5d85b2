"""A linear-chain conditional random field (CRF) with binary tags, run within a task.

The score of a tag sequence is the sum of the ``emissions`` of its tokens tagged 1, plus
``coupling`` for each adjacent pair tagged 1. With two tags, any transition matrix reduces to this
form. Sequences are concatenated and solved together by a prefix scan that halves the input at each
level, so one very long sequence costs no more than many short ones.
"""

from collections.abc import Iterator, Sequence

import numpy as np

UNTAGGED = -1

# Emissions are clipped to this magnitude, at which the other tag's probability is negligible.
_MAX_LOG_ODDS = 60.0


def compute_marginals(
    emissions: np.ndarray, is_first: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise marginals of each token, using forward-backward.

    These are the probabilities that the token has tag 1, and that both it and its predecessor do.
    ``is_first`` flags the first token of each sequence.
    """
    odds, transitions = _compute_potentials(emissions, is_first, coupling)
    forward = _forward_pass(odds, transitions)
    backward = _forward_pass(odds[::-1], np.roll(transitions[::-1], 1))[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = np.roll(forward, 1) * transitions * ~is_first
    return marginals, marginals * prev_odds / (1 + prev_odds)


def compute_windowed_marginals(
    windows: Sequence[tuple[np.ndarray, np.ndarray]], coupling: float
) -> Iterator[np.ndarray]:
    """Yield the marginals of tag 1 for consecutive, non-empty ``(emissions, is_first)`` windows.

    A sequence may span several windows. The context on each side of a window is passed in as one
    scalar message, so the result is exact even though windows are processed one at a time.
    """

    def solve_window(
        window: tuple[np.ndarray, np.ndarray], forward_msg: float, backward_msg: float
    ) -> np.ndarray:
        emissions = window[0].copy()
        is_first = window[1].copy()
        emissions[0] += 0 if is_first[0] else forward_msg
        emissions[-1] += backward_msg
        is_first[0] = True
        return compute_marginals(emissions, is_first, coupling)[0]

    def compute_message(probability: float) -> float:
        return np.log1p(probability * np.expm1(coupling))

    backward_msgs = [0.0]
    for window in windows[:0:-1]:
        backward_msgs.append(
            0.0
            if window[1][0]
            else compute_message(solve_window(window, 0, backward_msgs[-1])[0])
        )
    forward_msg = 0.0
    for window, backward_msg in zip(windows, reversed(backward_msgs)):
        forward_marginals = solve_window(window, forward_msg, 0)
        yield (
            solve_window(window, forward_msg, backward_msg)
            if backward_msg
            else forward_marginals
        )
        forward_msg = compute_message(forward_marginals[-1])


def compute_nll_terms(
    emissions: np.ndarray, is_first: np.ndarray, coupling: float, tags: np.ndarray
) -> np.ndarray:
    """Return per-token terms of the negative log-likelihood and its gradient, as three rows.

    The rows are the loss and its derivatives with respect to the token's emission and the coupling.
    ``UNTAGGED`` tokens are marginalized out, so their tags are in effect estimated by the model.
    """
    unclamped = np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    clamped = np.where(tags == UNTAGGED, unclamped, (2 * tags - 1) * _MAX_LOG_ODDS)

    def compute_log_partition_terms(scores: np.ndarray) -> np.ndarray:
        log_normalizers = np.log1p(
            _forward_pass(*_compute_potentials(scores, is_first, coupling))
        )
        return np.array(
            [log_normalizers, *compute_marginals(scores, is_first, coupling)]
        )

    terms = compute_log_partition_terms(unclamped) - compute_log_partition_terms(
        clamped
    )
    terms[0] += (clamped - unclamped) * (tags == 1)
    return terms


def _compute_potentials(
    emissions: np.ndarray, is_first: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    return odds, np.where(is_first, 1.0, np.exp(coupling))


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 at each token, conditioned only on it and the preceding tokens."""
    return _scan(odds * transitions, odds, np.ones_like(odds))


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the recurrence ``x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + 1)``, starting at 0.

    Two steps compose into one of the same form, so every second value is computed recursively.
    """
    if len(a) < 2:
        return b
    a1, b1, c1 = a[:-1:2], b[:-1:2], c[:-1:2]
    a2, b2, c2 = a[1::2], b[1::2], c[1::2]
    scale = 1 / (c2 * b1 + 1)
    x = np.empty_like(b)
    x[0] = b[0]
    x[1::2] = _scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
