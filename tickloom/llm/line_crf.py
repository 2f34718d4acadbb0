"""A linear-chain conditional random field (CRF) that labels lines as content or boilerplate.

The score of a label sequence is the weighted feature sum over its content lines, minus a
transition cost for each label change between adjacent lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 200


@dataclass(frozen=True)
class LineCrf:
    """CRF with one weight per line feature and a transition cost for label changes."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi-decoded mask of content lines. ``offsets`` delimit the documents."""
        emissions = (features @ np.array(self.weights)).tolist()
        offset_list = offsets.tolist()
        is_content = np.zeros(len(features), bool)
        for start, stop in zip(offset_list, offset_list[1:]):
            is_content[start:stop] = viterbi(emissions[start:stop], self.switch_cost)
        return is_content


def viterbi(emissions: Sequence[float], switch_cost: float) -> list[bool]:
    """Return the best label sequence given each line's content score. Ties favour content."""
    boilerplate_score = content_score = 0.0
    backpointers = []
    for emission in emissions:
        to_boilerplate = content_score - switch_cost
        to_content = boilerplate_score - switch_cost
        backpointers.append(
            (to_boilerplate >= boilerplate_score, content_score >= to_content)
        )
        boilerplate_score = max(boilerplate_score, to_boilerplate)
        content_score = max(content_score, to_content) + emission
    labels = []
    label = content_score >= boilerplate_score
    for prev_labels in reversed(backpointers):
        labels.append(label)
        label = prev_labels[label]
    return labels[::-1]


def log_likelihood(
    parameters: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log-likelihood and its gradient for equal-length sequences by forward-backward.

    ``parameters`` holds the weights followed by the switch cost. ``features`` has shape
    ``(n_sequences, n_lines, n_features)`` and ``labels`` has shape ``(n_sequences, n_lines)``.
    """
    emissions = features @ parameters[:-1]
    scores = np.stack([np.zeros_like(emissions), emissions], axis=-1)
    switch_cost = parameters[-1]
    n_lines = emissions.shape[1]

    def apply_transition(log_scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_scores, log_scores[:, ::-1] - switch_cost)

    forward = scores.copy()
    backward = np.zeros_like(scores)
    for line in range(1, n_lines):
        forward[:, line] += apply_transition(forward[:, line - 1])
        backward[:, -line - 1] = apply_transition(backward[:, -line] + scores[:, -line])
    log_z = np.logaddexp(*forward[:, -1].T)[:, None, None]
    content_probs = np.exp(forward + backward - log_z)[..., 1]
    expected_switches = np.exp(
        forward[:, :-1, ::-1] - switch_cost + (scores + backward)[:, 1:] - log_z
    ).sum()
    observed_switches = np.count_nonzero(np.diff(labels))
    value = (emissions * labels).sum() - switch_cost * observed_switches - log_z.sum()
    return value, np.append(
        np.tensordot(labels - content_probs, features),
        expected_switches - observed_switches,
    )


def fit_crf(features: np.ndarray, labels: np.ndarray, prior: LineCrf) -> LineCrf:
    """Fit a CRF by MAP estimation with BFGS, using a unit Gaussian prior centred on ``prior``."""
    prior_mean = np.array([*prior.weights, prior.switch_cost])

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = log_likelihood(parameters, features, labels)
        deviation = parameters - prior_mean
        return value - deviation @ deviation / 2, gradient - deviation

    parameters, identity = prior_mean, np.eye(len(prior_mean))
    (value, gradient), inv_hessian = objective(parameters), identity
    for _ in range(MAX_STEPS):
        step = inv_hessian @ gradient
        if step @ gradient < 1e-6:
            break
        while (trial := objective(parameters + step))[0] < value + 1e-4 * (
            step @ gradient
        ):
            step = step / 2
        grad_diff = gradient - trial[1]
        parameters, (value, gradient) = parameters + step, trial
        if step @ grad_diff <= 0:
            break
        projection = identity - np.outer(step, grad_diff) / (step @ grad_diff)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_diff
        )
    return LineCrf(tuple(parameters[:-1].tolist()), float(parameters[-1]))
