"""K-means for multiple initializations, values of k and cohorts, fitted in shared passes over the data.

MLlib fits one model per job and supports neither restarts nor custom initial centres, so a sweep over k with ten
initializations each would take thousands of passes. Here all runs are initialized by k-means|| from one set of
candidate centres (anchors). Each pass advances every run by one Lloyd iteration, and runs are compared after
convergence. Where possible, a pass assigns whole k-d tree leaves in bulk; see `kd_leaves`.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.vectors import (
    typed_literal,
    nearest_centre,
    squared_distance,
    vectors_to_sql,
)
from placewise.operators.clustering.cloud import ANCHORS, Cloud
from placewise.operators.clustering.kd_leaves import (
    KDTreeLeaves,
    compute_cluster_totals,
)
from placewise.plans.arrays import (
    centre_distances,
    find_nearest_rows,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

MAX_CLUSTERS = 10_000
MAX_ITERATIONS = 300
SEED = 42
N_INIT = 15

# A fit has converged when updating its centres would reduce its inertia by at most this fraction.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Centres:
    """Cluster centres and their IDs, used to assign points to the nearest centre."""

    numbers: Sequence[int]
    vectors: np.ndarray

    @classmethod
    def of_groups(
        cls, points: DataFrame, dimensions: int, group: str = "cluster"
    ) -> "Centres":
        """Compute the centroid of each non-negative `group`, using the group value as the cluster ID."""
        mean = F.array(
            *(F.expr(f"avg(vector[{axis}])") for axis in range(dimensions))
        ).alias("centre")
        return cls.from_table(
            points.filter(F.col(group) >= 0)
            .groupBy(F.col(group).alias("cluster"))
            .agg(mean)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centres":
        """Load centres from a DataFrame with `cluster` and `centre` columns."""
        rows = table.orderBy("cluster").take(MAX_CLUSTERS + 1)
        if len(rows) > MAX_CLUSTERS:
            raise ValueError(f"A model holds at most {MAX_CLUSTERS} centres.")
        return cls(
            [row.cluster for row in rows], np.array([row.centre for row in rows])
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame that `from_table` can load."""
        return create_small_dataframe(
            spark,
            zip(self.numbers, self.vectors.tolist()),
            "cluster int, centre array<double>",
        )

    def nearest(self) -> Column:
        """Return the ID of the centre nearest to `vector`, or null if any coordinate is null. Ties go to the first."""
        if not self.numbers:
            return F.lit(None).cast("int")
        index = nearest_centre(
            "vector", vectors_to_sql(self.vectors.tolist()), self.vectors.shape[1]
        )["index"]
        return F.when(
            F.expr("forall(vector, x -> x IS NOT NULL)"),
            typed_literal(list(self.numbers), "array<int>")[index],
        )

    def distance(self) -> Column:
        """Return the distance from `vector` to the centre identified by the `cluster` column."""
        if not self.numbers:
            return F.lit(None).cast("double")
        cluster_ids_sql = ", ".join(map(str, self.numbers))
        centre_sql = f"map_from_arrays(array({cluster_ids_sql}), {vectors_to_sql(self.vectors.tolist())})[cluster]"
        return F.sqrt(squared_distance("vector", centre_sql, self.vectors.shape[1]))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a `cluster` column with the ID of each point's nearest centre."""
        return points.withColumn("cluster", self.nearest())

    def reordered(self, order: Sequence[int]) -> "Centres":
        """Return the centres in the given index order, renumbered from 0."""
        return Centres(range(len(order)), self.vectors[list(order)])


@dataclass(frozen=True)
class Fit:
    """The result of one pass that assigns all points to `centres`.

    `means` are the centres for the next pass; an empty cluster keeps its centre.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float

    @classmethod
    def of(cls, centres: np.ndarray, totals: np.ndarray) -> "Fit":
        """Build a fit from the output of `_compute_assignment_totals`, summed over all points."""
        offsets, sizes = np.hsplit(totals[1:].reshape(len(centres), -1), [-1])
        return cls(
            centres,
            centres + offsets / np.maximum(sizes, 1),
            sizes.ravel(),
            float(totals[0]),
        )

    def has_settled(self, tolerance: float) -> bool:
        """Return whether the fit has converged within `tolerance` and no empty cluster was relocated."""
        squared_shifts = np.square(self.means - self.centres).sum(axis=1)
        return (
            squared_shifts @ self.sizes <= tolerance * self.inertia
            and not squared_shifts[self.sizes == 0].any()
        )

    def reseeded(self, sites: np.ndarray) -> "Fit":
        """Return a copy with each empty cluster's mean relocated to the point in `sites` farthest from all means."""
        means = self.means.copy()
        for empty_cluster in np.flatnonzero(self.sizes == 0):
            min_distances = centre_distances(sites, means).min(axis=0)
            if min_distances.any():
                means[empty_cluster] = sites[min_distances.argmax()]
        return replace(self, means=means)


def fit_kmeans(
    cloud: Cloud,
    ks: Sequence[int] | Mapping[int, Sequence[int]],
    *,
    starts: int = N_INIT,
    seed: int = SEED,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_ITERATIONS,
) -> dict[tuple[int, int], Fit]:
    """Return the best fit of `starts` runs for each (cohort, k). `ks` may be specified per cohort.

    Values of k above a cohort's point count are skipped. The returned `centres` are the best run's final means,
    and `inertia` and `sizes` are computed for those centres. If a run has not converged after `max_passes` passes
    over the data, a warning is logged and its latest result is used in the comparison.
    """
    ks_by_cohort = ks if isinstance(ks, Mapping) else dict.fromkeys(cloud.cohorts, ks)
    if min(starts, max_passes) < 1 or not all(
        1 <= k <= MAX_CLUSTERS for cohort_ks in ks_by_cohort.values() for k in cohort_ks
    ):
        raise ValueError(
            f"K-means needs at least one start, one pass and k from 1 to {MAX_CLUSTERS}."
        )
    fits = {}
    for batch in cloud.batches():
        if keys := [
            (cohort, k)
            for cohort, size in batch.cohorts.items()
            for k in ks_by_cohort.get(cohort, ())
            if k <= size
        ]:
            fits |= _select_best_fits(batch, keys, starts, seed, tolerance, max_passes)
    return fits


def refit_from_centres(
    points: DataFrame, start: Centres, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Run Lloyd's algorithm from `start` until no point is reassigned, preserving cluster IDs.

    Adds each point's last assigned `cluster` and its `distance` to that cluster's final centre. An empty cluster
    keeps its centre. Returns an empty DataFrame if `start` has no centres.
    """
    final_centres = assignment_centres = start
    if start.numbers:
        cloud = Cloud.of(points, start.vectors.shape[1])
        previous_vectors = None
        for _ in range(max_passes * len(cloud.cohorts)):
            totals = cloud.total(
                _compute_totals_and_reassignments,
                {(0,): (final_centres.vectors, previous_vectors)},
            )[
                0,
            ]
            assignment_centres = final_centres
            final_centres = Centres(
                start.numbers, Fit.of(final_centres.vectors, totals[:-1]).means
            )
            if not totals[-1]:
                break
            previous_vectors = assignment_centres.vectors
    assigned_df = assignment_centres.assign(
        points if start.numbers else points.limit(0)
    )
    return assigned_df.withColumn("distance", final_centres.distance())


def sort_centres(centres: np.ndarray) -> np.ndarray:
    """Sort centres lexicographically so that cluster IDs do not depend on the initialization."""
    return centres[np.lexsort(centres.T[::-1])]


def _select_best_fits(
    cloud: Cloud,
    keys: Sequence[tuple],
    starts: int,
    seed: int,
    tolerance: float,
    max_passes: int,
) -> dict[tuple, Fit]:
    anchors = cloud.anchors(max(ANCHORS, *(4 * k for _, k in keys)), seed)
    initial_centres = _init_centres(cloud, anchors, keys, starts, seed)

    best_fits: dict[tuple, Fit] = {}
    for (cohort, k, _), fit in _run_lloyd_iterations(
        cloud, initial_centres, anchors, tolerance, max_passes
    ).items():
        # The margin prevents rounding error from breaking ties between equally good runs.
        if (cohort, k) not in best_fits or fit.inertia < best_fits[
            cohort, k
        ].inertia * (1 - 1e-9):
            best_fits[cohort, k] = fit
    return _run_lloyd_step(cloud, {key: fit.means for key, fit in best_fits.items()})


def _run_lloyd_iterations(
    cloud: Cloud,
    active_centres: dict[tuple, np.ndarray],
    anchors: dict[int, np.ndarray],
    tolerance: float,
    max_passes: int,
) -> dict[tuple, Fit]:
    """Run Lloyd's algorithm on all points from each set of centres until it converges or reaches `max_passes`."""
    fits: dict[tuple, Fit] = {}
    for _ in range(max_passes):
        fits |= {
            key: fit.reseeded(anchors[key[0]])
            for key, fit in _run_lloyd_step(cloud, active_centres).items()
        }
        active_centres = {
            key: fits[key].means
            for key in active_centres
            if not fits[key].has_settled(tolerance)
        }
        if not active_centres:
            return fits
    log.warning(
        "%d k-means starts had not settled after %d passes",
        len(active_centres),
        max_passes,
    )
    return fits


def _run_lloyd_step(
    cloud: Cloud, centres: Mapping[tuple, np.ndarray]
) -> dict[tuple, Fit]:
    totals = cloud.total_prepared(
        lambda *arrays: KDTreeLeaves(*arrays).assignment_totals, centres
    )
    return {key: Fit.of(centres[key], totals[key]) for key in centres}


def _compute_assignment_totals(
    centres: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return compute_cluster_totals(
        centres, centre_distances(vectors, centres).argmin(axis=0), vectors, weights
    )


def _compute_candidate_totals(
    anchors: np.ndarray, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return compute_cluster_totals(
        anchors, find_nearest_rows(vectors, anchors)[0], vectors, weights
    )


def _compute_totals_and_reassignments(
    model: tuple, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the assignment totals followed by the number of reassigned vectors (all, without previous centres)."""
    centres, previous_centres = model
    labels = centre_distances(vectors, centres).argmin(axis=0)
    previous_labels = (
        -1
        if previous_centres is None
        else centre_distances(vectors, previous_centres).argmin(axis=0)
    )
    return np.append(
        compute_cluster_totals(centres, labels, vectors, weights),
        np.count_nonzero(labels != previous_labels),
    )


def _init_centres(
    cloud: Cloud,
    anchors: Mapping[int, np.ndarray],
    keys: Sequence[tuple[int, int]],
    starts: int,
    seed: int,
) -> dict[tuple, np.ndarray]:
    """Compute initial centres for each (cohort, k, start) by reclustering the anchors, weighted by point count.

    Runs with the same initial centres would produce identical iterations, so they are deduplicated, keeping the first.
    """
    anchor_totals = cloud.total(
        _compute_candidate_totals, {(cohort,): anchors[cohort] for cohort, _ in keys}
    )
    anchor_fits = {
        cohort: Fit.of(anchors[cohort], totals)
        for (cohort,), totals in anchor_totals.items()
    }
    unique_starts = {}
    for (cohort, k), start in product(keys, range(starts)):
        vectors = np.asfortranarray(anchor_fits[cohort].means)
        weights = anchor_fits[cohort].sizes
        centres = _kmeans_plus_plus(
            vectors, weights, k, np.random.default_rng([seed, start, k])
        )
        for _ in range(MAX_ITERATIONS):
            fit = Fit.of(centres, _compute_assignment_totals(centres, vectors, weights))
            centres = fit.means
            if fit.has_settled(TOLERANCE):
                break
        centres = sort_centres(centres)
        assignment_key = centre_distances(vectors, centres).argmin(axis=0).tobytes()
        unique_starts.setdefault(
            (cohort, k, assignment_key), ((cohort, k, start), centres)
        )
    return dict(unique_starts.values())


def _kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select k centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that minimizes inertia.
    """
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    min_distances = centre_distances(vectors, vectors[centre_indices])[0]
    while len(centre_indices) < k:
        sampling_weights = (
            min_distances * weights if min_distances @ weights else weights
        )
        candidates = rng.choice(
            len(vectors),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            min_distances, centre_distances(vectors, vectors[candidates])
        )
        best = (candidate_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return vectors[centre_indices]
