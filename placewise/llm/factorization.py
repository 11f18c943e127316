"""A factorization machine for binary classification (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a short latent factor vector. Two features interact through the dot product of
their vectors. The interaction sum is computed without enumerating pairs: for each factor, it is half the difference
between the squared sum and the sum of squares.
"""

from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

from placewise.llm.words import sizes_to_offsets, offsets_to_segment_ids

MINIBATCH_SIZE = 64


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format.

    Row i holds the `features` and `values` in `[bounds[i], bounds[i + 1])`. Each row must have at least one entry
    and no duplicate features.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at `row_indices`, in that order."""
        offsets = sizes_to_offsets(
            self.bounds[row_indices + 1] - self.bounds[row_indices]
        )
        entry_indices = (
            np.arange(offsets[-1])
            + (self.bounds[row_indices] - offsets[:-1])[offsets_to_segment_ids(offsets)]
        )
        return SparseRows(
            offsets, self.features[entry_indices], self.values[entry_indices]
        )

    def sum(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry `terms` within each row."""
        return np.add.reduceat(terms, self.bounds[:-1])


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a global `bias`, plus one entry in `weights` and one row in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int = 8,
        l2_penalty: float = 1.0,
        learning_rate: float = 0.1,
        num_steps: int = 800,
        seed: int = 0,
    ) -> "FactorizationMachine":
        """Minimize L2-regularized logistic loss with `num_steps` of minibatch AdaGrad, shuffling rows each epoch.

        The bias is the smoothed log odds of the labels. Empty or single-class labels give a bias-only model.
        """
        num_positives = int(np.count_nonzero(labels))
        model = cls(
            float(np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))),
            np.zeros(num_features),
            np.zeros((num_features, rank)),
        )
        if num_positives in (0, len(labels)):
            return model
        rng = np.random.default_rng(seed)
        feature_counts = np.bincount(rows.features, minlength=num_features)
        model.factors[feature_counts > 0] = rng.normal(
            0, 0.01, (np.count_nonzero(feature_counts), rank)
        )
        order = np.concatenate(
            [
                rng.permutation(len(labels))
                for _ in range(num_steps * MINIBATCH_SIZE // len(labels) + 1)
            ]
        )
        squared_gradients = np.full((num_features, 1 + rank), 1e-2)
        for batch_indices in order[: num_steps * MINIBATCH_SIZE].reshape(num_steps, -1):
            batch = rows.take(batch_indices)
            active_features, batch_counts = np.unique(
                batch.features, return_counts=True
            )
            parameters = np.column_stack(
                [model.weights[active_features], model.factors[active_features]]
            )
            # Spread each feature's L2 penalty over its occurrences, so a step updates only the features in its batch.
            gradient = (
                model.gradient(batch, labels[batch_indices])
                + (l2_penalty * batch_counts / feature_counts[active_features])[:, None]
                * parameters
            )
            squared_gradients[active_features] += np.square(gradient)
            parameters -= (
                learning_rate * gradient / np.sqrt(squared_gradients[active_features])
            )
            model.weights[active_features], model.factors[active_features] = (
                parameters[:, 0],
                parameters[:, 1:],
            )
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row, in time linear in its feature count."""
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(self.margins(rows))

    def margin_parts(
        self, rows: SparseRows, feature_to_field: np.ndarray, num_fields: int
    ) -> np.ndarray:
        """Decompose each row's log odds, excluding the bias, into contributions by field.

        The result has one column per field for its linear terms and within-field interactions, followed by one
        column per pair of fields for their cross-field interactions.
        """
        field_margins, field_sums = [], []
        for field in range(num_fields):
            margins, _, factor_sums = self._forward(
                replace(
                    rows,
                    values=rows.values * (feature_to_field[rows.features] == field),
                )
            )
            field_margins.append(margins - self.bias)
            field_sums.append(factor_sums)
        return np.column_stack(
            [
                *field_margins,
                *(
                    (first * second).sum(axis=1)
                    for first, second in combinations(field_sums, 2)
                ),
            ]
        )

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed loss with respect to each feature's weight and factors.

        The result has one row per distinct feature in `rows`, in ascending order.
        """
        margins, scaled_factors, factor_sums = self._forward(rows)
        row_ids, (_, feature_indices) = offsets_to_segment_ids(rows.bounds), np.unique(
            rows.features, return_inverse=True
        )
        errors = (_sigmoid(margins) - labels)[row_ids] * rows.values
        partials = [1, *(factor_sums[row_ids] - scaled_factors).T]
        return np.column_stack(
            [np.bincount(feature_indices, errors * partial) for partial in partials]
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled_factors = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        factor_sums = rows.sum(scaled_factors)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ef,ef->e", scaled_factors, scaled_factors) / 2
        )
        return (
            self.bias + rows.sum(unary_terms) + np.square(factor_sums).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
