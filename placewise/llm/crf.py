"""A linear-chain conditional random field with two labels and sparse features (Lafferty et al., 2001)."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class SequenceBatch:
    """A flattened batch of item sequences, whose lengths are given by `chain_lengths`.

    `joints` holds the transition type from the previous item: 1 for a close link and 0 for a loose one.
    `features[i]` applies to the item range `[firsts[i], ends[i])`, so a feature shared by many adjacent items is
    stored, and its weight looked up, only once.
    """

    chain_lengths: np.ndarray
    joints: np.ndarray
    features: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each item's emission score for label 1, the sum of its feature weights."""
        feature_weights = weights.take(self.features)
        size = len(self.joints) + 1
        return np.cumsum(
            np.bincount(self.firsts, feature_weights, size)
            - np.bincount(self.ends, feature_weights, size)
        )[:-1]

    @cached_property
    def steps(self) -> list[np.ndarray]:
        """Item indices at each time step after the first, used to vectorize across sequences."""
        starts = (np.cumsum(self.chain_lengths) - self.chain_lengths)[
            np.argsort(-self.chain_lengths)
        ]
        active_counts = len(starts) - np.cumsum(np.bincount(self.chain_lengths))[1:-1]
        return [
            starts[:num_active] + position
            for position, num_active in enumerate(active_counts.tolist(), 1)
        ]

    @cached_property
    def lasts(self) -> np.ndarray:
        """Index of the last item in each non-empty sequence."""
        return np.cumsum(self.chain_lengths)[self.chain_lengths > 0] - 1


@dataclass(frozen=True)
class ChainModel:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of the feature `weights` of items labelled 1, plus
    `transitions[transition_type, a, b]` for each transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        labels: np.ndarray,
        num_features: int,
        l2_penalty: float = 1.0,
        max_iter: int = 80,
    ) -> "ChainModel":
        """Fit a model with `num_features` weights by L2-regularized maximum likelihood."""
        weights = np.zeros(num_features)
        if not len(labels):
            return cls(weights, np.zeros((2, 2, 2)))
        feature_counts = np.bincount(
            batch.features, batch.ends - batch.firsts, num_features
        )
        active_features = np.flatnonzero(feature_counts)
        # Precondition by rescaling the weights, since the loss has higher curvature along frequent features.
        scales = (
            np.append(feature_counts[active_features], [len(labels)] * 8) / 100
            + l2_penalty
        ) ** -0.5

        def build_model(params: np.ndarray) -> "ChainModel":
            weights[active_features] = (params * scales)[:-8]
            return cls(weights, (params * scales)[-8:].reshape(2, 2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, weight_grad, transition_grad = build_model(params).loss(batch, labels)
            gradient = (
                np.append(weight_grad[active_features], transition_grad)
                + l2_penalty * params * scales
            )
            return (
                loss + l2_penalty / 2 * np.square(params * scales).sum(),
                gradient * scales,
            )

        return build_model(_minimize_lbfgs(objective, np.zeros(len(scales)), max_iter))

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using Viterbi decoding. Ties resolve to label 0."""
        best_scores = self._emissions(batch)
        backpointers = np.zeros(best_scores.shape, np.int8)
        for items in batch.steps:
            path_scores = (
                best_scores[items - 1, :, None] + self.transitions[batch.joints[items]]
            )
            backpointers[items] = path_scores[:, 1] > path_scores[:, 0]
            best_scores[items] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = best_scores.argmax(axis=1)
        for items in reversed(batch.steps):
            labels[items - 1] = backpointers[items, labels[items]]
        return labels

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood of `labels` and its gradients with respect to weights and transitions."""
        emissions = self._emissions(batch)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for items in batch.steps:
            path_scores = (
                forward[items - 1, :, None] + self.transitions[batch.joints[items]]
            )
            forward[items] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for items in reversed(batch.steps):
            path_scores = (
                self.transitions[batch.joints[items]]
                + (emissions[items] + backward[items])[:, None]
            )
            backward[items - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])

        log_z = np.logaddexp(*(forward + backward).T)
        next_items = np.concatenate([np.empty(0, np.int64), *batch.steps])
        suffix_scores = (emissions + backward - log_z[:, None])[next_items, None]
        transition_types = batch.joints[next_items]
        pair_marginals = np.exp(
            forward[next_items - 1, :, None]
            + self.transitions[transition_types]
            + suffix_scores
        )
        expected = np.tensordot(
            [1 - transition_types, transition_types], pair_marginals, axes=1
        )
        observed = np.bincount(
            4 * transition_types + 2 * labels[next_items - 1] + labels[next_items],
            minlength=8,
        ).reshape(2, 2, 2)
        errors = np.exp(forward[:, 1] + backward[:, 1] - log_z) - labels
        loss = (
            log_z[batch.lasts].sum()
            - (emissions[:, 1] * labels).sum()
            - (observed * self.transitions).sum()
        )
        error_cumsum = np.append(0, np.cumsum(errors))
        weight_grad = np.bincount(
            batch.features,
            error_cumsum[batch.ends] - error_cumsum[batch.firsts],
            len(self.weights),
        )
        return loss, weight_grad, expected - observed

    def _emissions(self, batch: SequenceBatch) -> np.ndarray:
        margins = batch.margins(self.weights)
        return np.column_stack([np.zeros(len(margins)), margins])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with backtracking line search.

    `objective` must be strictly convex and return its value and gradient.
    """
    history, (value, gradient) = deque(maxlen=10), objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= 1 + np.linalg.norm(gradient)
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step

        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ) + 1e-9:
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, improvement, (value, gradient) = (
            params + direction,
            value - trial[0],
            trial,
        )
        if improvement <= 1e-4 * value:
            break
    return params
