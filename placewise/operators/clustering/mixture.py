"""Full-covariance Gaussian mixture models, fitted by expectation-maximization (EM) over all points.

MLlib's implementation uses random initialization and no regularization, so it often misses well-separated clusters
and breaks down when a component contains a single outlier. This implementation initializes from k-means and adds a
floor to every variance.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.clustering.cloud import Cloud
from placewise.plans.arrays import from_matrix, create_small_dataframe, to_matrix

log = logging.getLogger(__name__)

MAX_ITERATIONS = 300
TOLERANCE = 1e-3
VARIANCE_FLOOR = 1e-6

# Weight given to an empty component to avoid log(0).
_MIN_COMPONENT_WEIGHT = np.finfo(float).eps


@dataclass(frozen=True)
class Mixture:
    """Weights, means and covariance matrices of the components, in cluster order."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's posterior `memberships` and its most likely component as `cluster`."""
        return assign_memberships(points, {0: self}, F.lit(0))

    def reordered(self, order: Sequence[int]) -> "Mixture":
        """Return a copy of the mixture with its components in the given order."""
        order = list(order)
        return Mixture(self.weights[order], self.means[order], self.covariances[order])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the mixture as a DataFrame with one row per component."""
        rows = zip(
            range(len(self.weights)),
            self.weights.tolist(),
            self.means.tolist(),
            self.covariances.tolist(),
        )
        schema = "cluster int, weight double, mean array<double>, covariance array<array<double>>"
        return create_small_dataframe(spark, rows, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "Mixture":
        """Load a mixture from a DataFrame produced by `to_table`."""
        _, *parameters = zip(*sorted(df.collect()))
        return cls(*map(np.array, parameters))

    def posterior(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the membership probabilities (one row per vector) and each vector's log-likelihood."""
        log_probs = np.empty((len(self.weights), len(vectors)))
        for log_prob, weight, mean, covariance in zip(
            log_probs, self.weights, self.means, self.covariances
        ):
            variances, eigenvectors = np.linalg.eigh(covariance)
            variances = np.maximum(variances, VARIANCE_FLOOR)
            whitened = (vectors - mean) @ (eigenvectors / np.sqrt(variances))
            squared_mahalanobis = np.einsum("ij,ij->i", whitened, whitened)
            log_prob[:] = (
                np.log(weight)
                - (np.log(2 * np.pi * variances).sum() + squared_mahalanobis) / 2
            )
        max_log_prob = log_probs.max(axis=0)
        unnormalized_probs = np.exp(log_probs - max_log_prob)
        normalizer = unnormalized_probs.sum(axis=0)
        return (unnormalized_probs / normalizer).T, max_log_prob + np.log(normalizer)


def assign_memberships(
    points: DataFrame, mixtures: Mapping[int, Mixture], cohort: Column
) -> DataFrame:
    """Add `memberships` and `cluster` as in `Mixture.assign`, using the mixture for each point's cohort.

    Every cohort must have a mixture. Memberships are zero-padded to the largest number of components.
    """
    k = max((len(mixture.weights) for mixture in mixtures.values()), default=0)

    @F.arrow_udf("array<double>")
    def posterior(cohorts: pa.Array, vectors: pa.Array) -> pa.Array:
        cohorts, vectors, memberships = (
            cohorts.to_numpy(),
            to_matrix(vectors),
            np.zeros((len(vectors), k)),
        )
        for cohort_id in np.unique(cohorts).tolist():
            mask = cohorts == cohort_id
            mixture = mixtures[cohort_id]
            memberships[mask, : len(mixture.weights)] = mixture.posterior(
                vectors[mask]
            )[0]
        return from_matrix(memberships)

    most_likely_cluster = F.expr(
        "int(array_position(memberships, array_max(memberships))) - 1"
    )
    return points.withColumn("memberships", posterior(cohort, "vector")).withColumn(
        "cluster", most_likely_cluster
    )


def fit_mixtures(
    cloud: Cloud,
    centres: Mapping[int, np.ndarray],
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
) -> dict[int, Mixture]:
    """Fit a mixture for each cohort in `centres`, initializing one component from each centre.

    Each pass over the data runs one EM iteration for every unconverged mixture. A mixture has converged when its mean
    log-likelihood changes by less than `tolerance`. At `max_passes`, logs a warning and returns the latest estimates.
    """
    mixtures = {
        cohort: _init_mixture_from_centres(cohort_centres)
        for cohort, cohort_centres in centres.items()
    }
    active_log_likelihoods = dict.fromkeys(mixtures, -np.inf)
    for _ in range(max_passes):
        if not active_log_likelihoods:
            return mixtures
        for (cohort,), totals in cloud.total(
            _e_step, {(key,): mixtures[key] for key in active_log_likelihoods}
        ).items():
            mixtures[cohort], log_likelihood = _m_step(mixtures[cohort], totals)
            if abs(log_likelihood - active_log_likelihoods.pop(cohort)) >= tolerance:
                active_log_likelihoods[cohort] = log_likelihood
    log.warning("Stopped fitting mixtures after %d passes", max_passes)
    return mixtures


def _init_mixture_from_centres(centres: np.ndarray) -> Mixture:
    """Build a mixture with variances small enough that its memberships match the k-means assignment.

    Duplicate centres get negligible weight.
    """
    k, dimensions = centres.shape
    weights = np.full(k, _MIN_COMPONENT_WEIGHT)
    weights[np.unique(centres, axis=0, return_index=True)[1]] = 1
    return Mixture(
        weights / weights.sum(),
        centres,
        np.tile(VARIANCE_FLOOR * np.eye(dimensions), (k, 1, 1)),
    )


def _e_step(mixture: Mixture, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return a flat array of the log-likelihood followed by each component's sufficient statistics.

    Moments are taken about the component's current mean to avoid catastrophic cancellation.
    """
    memberships, log_likelihoods = mixture.posterior(vectors)
    totals = [[log_likelihoods @ weights]]
    for mean, responsibilities in zip(mixture.means, memberships.T * weights):
        offsets = vectors - mean
        totals += [
            [responsibilities.sum()],
            responsibilities @ offsets,
            ((offsets.T * responsibilities) @ offsets).ravel(),
        ]
    return np.concatenate(totals)


def _m_step(mixture: Mixture, totals: np.ndarray) -> tuple[Mixture, float]:
    """Return the updated mixture and the mean log-likelihood of the mixture that produced `totals`."""
    k, dimensions = mixture.means.shape
    moments = totals[1:].reshape(k, -1)
    sizes = np.maximum(moments[:, :1], _MIN_COMPONENT_WEIGHT)
    shifts = moments[:, 1 : dimensions + 1] / sizes
    scatter = (moments[:, dimensions + 1 :] / sizes).reshape(k, dimensions, dimensions)
    covariances = (
        scatter
        - shifts[:, :, None] * shifts[:, None, :]
        + VARIANCE_FLOOR * np.eye(dimensions)
    )
    return (
        Mixture(sizes[:, 0] / sizes.sum(), mixture.means + shifts, covariances),
        totals[0] / sizes.sum(),
    )
