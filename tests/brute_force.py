"""Brute-force reference implementations for validating the distributed clustering algorithms and metrics."""

import numpy as np
from pyspark.sql import DataFrame


def collect_column(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column's values, sorted by location."""
    return np.array(
        [value for _, value in sorted(df.select("location", column).collect())]
    )


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(np.asarray(a)[:, None] - np.asarray(b)[None]).sum(axis=2))


def normalize_labels(labels) -> list[int]:
    """Renumber clusters in order of first appearance so that equivalent clusterings compare equal."""
    label_to_id: dict = {}
    return [label_to_id.setdefault(label, len(label_to_id)) for label in labels]


def silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for label, distances in zip(labels, pairwise_distances(vectors, vectors)):
        intra_distances = distances[labels == label]
        a = intra_distances.sum() / max(len(intra_distances) - 1, 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append(
            (b - a) / max(a, b) if len(intra_distances) > 1 and max(a, b) > 0 else 0.0
        )
    return np.array(scores)


def silhouettes_in_blocks(
    vectors: np.ndarray, *labelings: np.ndarray
) -> list[np.ndarray]:
    """Compute `silhouettes` per labeling without a full distance matrix. Assumes no singleton clusters."""
    one_hots = [np.eye(labels.max() + 1)[labels] for labels in labelings]
    sq_norms = np.square(vectors).sum(axis=1)
    ones = np.ones(len(vectors))
    all_one_hots = np.hstack(one_hots)
    left = np.column_stack([-2 * vectors, sq_norms, ones])
    right = np.vstack([vectors.T, ones, sq_norms])
    sums = np.vstack(
        [
            np.sqrt(np.abs(block @ right)) @ all_one_hots
            for block in np.array_split(left, len(left) // 8)
        ]
    )
    scores = []
    for one_hot, distance_sums in zip(
        one_hots, np.hsplit(sums, np.cumsum([one_hot.shape[1] for one_hot in one_hots]))
    ):
        a = (distance_sums / (one_hot.sum(axis=0) - 1))[one_hot == 1]
        b = np.where(one_hot == 1, np.inf, distance_sums / one_hot.sum(axis=0)).min(
            axis=1
        )
        scores.append((b - a) / np.maximum(a, b))
    return scores


def dbscan(
    vectors: np.ndarray, eps: float, min_samples: int
) -> tuple[list[int], list[bool]]:
    is_neighbour = pairwise_distances(vectors, vectors) <= eps
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(vectors), -1)
    for core_index in np.flatnonzero(is_core):
        if labels[core_index] < 0:
            cluster, stack = labels.max() + 1, [core_index]
            while stack:
                neighbours = np.flatnonzero(is_neighbour[stack.pop()] & (labels < 0))
                labels[neighbours] = cluster
                stack += neighbours[is_core[neighbours]].tolist()
    return labels.tolist(), is_core.tolist()


def lloyd(
    vectors: np.ndarray, centroids: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(max_iter):
        previous_labels, labels = labels, pairwise_distances(vectors, centroids).argmin(
            axis=1
        )
        centroids = np.array(
            [
                vectors[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def inertia(vectors: np.ndarray, centroids: np.ndarray) -> float:
    return float(np.square(pairwise_distances(vectors, centroids).min(axis=1)).sum())


def median_inertia(vectors: np.ndarray, k: int, num_runs: int = 15) -> float:
    """Return the median inertia over standard k-means++ runs with one initialization each."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(num_runs):
        centroids = [rng.choice(vectors)]
        while len(centroids) < k:
            sq_distances = np.square(pairwise_distances(vectors, centroids).min(axis=1))
            centroids.append(rng.choice(vectors, p=sq_distances / sq_distances.sum()))
        inertias.append(inertia(vectors, lloyd(vectors, np.array(centroids))[1]))
    return float(np.median(inertias))


def assert_good_kmeans(vectors: np.ndarray, labels: np.ndarray) -> None:
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(labels.max() + 1)]
    )
    assert (
        pairwise_distances(vectors, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert inertia(vectors, centroids) <= 1.02 * median_inertia(vectors, len(centroids))


def em_step(
    vectors: np.ndarray, responsibilities: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Gaussian mixture EM step and return the updated responsibilities and mean log-likelihood."""
    log_probs = []
    for weights in responsibilities.T:
        centred = vectors - np.average(vectors, axis=0, weights=weights)
        covariance = np.cov(vectors.T, aweights=weights, bias=True) + 1e-6 * np.eye(
            vectors.shape[1]
        )
        mahalanobis = (centred * np.linalg.solve(covariance, centred.T).T).sum(axis=1)
        log_probs.append(
            np.log(weights.mean())
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_likelihoods).T, float(log_likelihoods.mean())


def assert_converged_mixture(vectors: np.ndarray, responsibilities: np.ndarray) -> None:
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    updated, log_likelihood = em_step(vectors, responsibilities)
    assert log_likelihood > em_step(vectors, np.ones((len(vectors), 1)))[1]
    assert em_step(vectors, updated)[1] - log_likelihood < 0.005


def principal_components(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the projection onto the first two principal components and their explained variance ratios."""
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    return centred @ axes.T, singular_values[:2] ** 2 / np.square(singular_values).sum()
