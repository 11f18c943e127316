"""Fit, select and compare clustering models for one feature table, caching intermediate results."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.operators.clustering.cloud import Cloud
from placewise.operators.clustering.density import (
    EPS,
    MIN_SAMPLES,
    DBSCANModel,
    validate_dbscan_params,
    fit_dbscan,
)
from placewise.operators.clustering.kmeans import (
    MAX_CLUSTERS,
    SEED,
    N_INIT,
    Centres,
    Fit,
    fit_kmeans,
    sort_centres,
)
from placewise.operators.clustering.mixture import Mixture, fit_mixtures
from placewise.operators.clustering.projection import PCAProjection, fit_pca
from placewise.operators.clustering.separation import estimate_mean_silhouettes
from placewise.operators.features import FeatureTable
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.parallel import once

METHODS = ("kmeans", "gmm", "dbscan")
MAX_K = 8
SWEEP_N_INIT = 10
FALLBACK_K = 2

# The elbow is where adding a cluster reduces inertia by less than this fraction of the previous reduction.
ELBOW_RATIO = 0.6

_CENTRES_SCHEMA = "centres array<array<double>>"

Model = Centres | Mixture | DBSCANModel


@dataclass(frozen=True)
class Method:
    """A clustering method and its parameters. If `k` is omitted, k-means and GMM select it by silhouette score."""

    name: str
    k: int | None = None
    eps: float = EPS
    min_samples: int = MIN_SAMPLES

    def __post_init__(self) -> None:
        if self.name not in METHODS:
            raise ValueError(
                f"Unknown clustering method {self.name!r}; choose from {', '.join(METHODS)}"
            )
        if self.name == "dbscan" and self.k is not None:
            raise ValueError(
                "DBSCAN finds the number of clusters itself and takes no k"
            )
        if self.name != "dbscan" and (self.eps, self.min_samples) != (EPS, MIN_SAMPLES):
            raise ValueError(f"eps and min_samples apply to DBSCAN, not to {self.name}")
        if self.k is not None and not (
            isinstance(self.k, int) and 1 <= self.k <= MAX_CLUSTERS
        ):
            raise ValueError(
                f"k must be a whole number from 1 to {MAX_CLUSTERS}, not {self.k!r}"
            )
        validate_dbscan_params(self.eps, self.min_samples)

    @property
    def chooses_k(self) -> bool:
        """Whether the number of clusters is selected by a sweep over k."""
        return self.name != "dbscan" and self.k is None

    @property
    def min_points(self) -> int:
        """The minimum number of points the method requires."""
        return 3 if self.chooses_k else self.k or 0


def find_elbow(inertias: Sequence[float]) -> int:
    """Return the first k at which the inertia curve (starting at k = 1) flattens, or `FALLBACK_K` if it never does."""
    reductions = -np.diff(inertias)
    elbow_indices = np.flatnonzero(reductions[1:] < ELBOW_RATIO * reductions[:-1])
    return int(elbow_indices[0]) + 2 if elbow_indices.size else FALLBACK_K


class ClusterAnalysis:
    """Cluster analysis of one feature table. Results are computed lazily, cached and shared between threads."""

    def __init__(
        self,
        table: FeatureTable,
        *,
        max_k: int = MAX_K,
        starts: int = N_INIT,
        seed: int = SEED,
    ):
        if max_k < 2 or starts < 1 or seed < 0:
            raise ValueError(
                "A study needs max_k of 2 or more, at least one start and a seed of 0 or more"
            )
        self.table = table
        self.spark = table.points.sparkSession
        self.dimensions = len(table.features)
        self.max_k = max_k
        self.starts = starts
        self.seed = seed

    def can_fit(self, config: Method) -> bool:
        """Return whether there are enough points for the configured method."""
        return self.table.count >= config.min_points

    def model(self, config: Method) -> Model:
        """Return the fitted model, with clusters numbered from 0 in order of their minimum location."""
        if config.name == "dbscan":
            return self._dbscan(config.eps, config.min_samples)
        k = (config.k or self.best_k()) if self.can_fit(config) else 0
        return self._kmeans(k) if config.name == "kmeans" else self._mixture(k)

    def assigned(self, config: Method) -> DataFrame:
        """Return the points with their assigned `cluster`, or an empty DataFrame if there are too few to fit."""
        points = self.table.points
        return self.model(config).assign(
            points if self.can_fit(config) else points.limit(0)
        )

    @once
    def kmeans_silhouette(self, k: int | None) -> float:
        """Return the mean k-means silhouette for `k` (the best k if None), or -1 with fewer than two clusters."""
        if not self.can_fit(Method("kmeans", k)):
            return -1.0
        return estimate_mean_silhouettes(
            self._cloud(), {(0,): self._centres(k or self.best_k())}, self.seed
        )[
            0,
        ]

    @once
    def projection(self) -> PCAProjection:
        """Return the projection onto the first two principal components."""
        return fit_pca(self.table.points, self.dimensions)

    @once
    def k_scores(self) -> dict[int, float]:
        """Return the mean k-means silhouette for each k from 2 to `max_k` that is less than the point count."""
        centres_by_key = {
            (0, k): np.array(self._swept_centres(k)) for k in self._sweep() if k >= 2
        }
        return {
            k: score
            for (_, k), score in estimate_mean_silhouettes(
                self._cloud(), centres_by_key, self.seed
            ).items()
        }

    def best_k(self) -> int:
        """Return the smallest k with the highest mean silhouette, or `FALLBACK_K` with fewer than three points."""
        scores = self.k_scores()
        return max(scores, key=scores.get, default=FALLBACK_K)

    def silhouette_curve(self) -> DataFrame:
        """Return the mean `silhouette`, an `is_chosen` flag and the `centres` for each k, starting at 2."""
        rows = [
            (k, score, k == self.best_k(), self._swept_centres(k))
            for k, score in self.k_scores().items()
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            f"k int, silhouette double, is_chosen boolean, {_CENTRES_SCHEMA}",
        )

    def inertia_curve(self) -> DataFrame:
        """Return the `inertia` (within-cluster sum of squares) and `centres` for each k, starting at 1."""
        rows = [
            (k, fit.inertia, self._swept_centres(k)) for k, fit in self._sweep().items()
        ]
        return create_small_dataframe(
            self.spark, rows, f"k int, inertia double, {_CENTRES_SCHEMA}"
        )

    def elbow_choice(self) -> DataFrame:
        """Return a single row with the elbow method's `best_k`, all `inertias` and the selected `centres`."""
        inertias = (
            [fit.inertia for fit in self._sweep().values()]
            if self.table.count >= 3
            else []
        )
        best_k = find_elbow(inertias)
        row = (best_k, inertias, self._swept_centres(best_k) if inertias else [])
        return create_small_dataframe(
            self.spark, [row], f"best_k int, inertias array<double>, {_CENTRES_SCHEMA}"
        )

    @once
    def _cloud(self) -> Cloud:
        return Cloud.of(self.table.points, self.dimensions)

    @once
    def _sweep(self) -> dict[int, Fit]:
        k_values = range(1, min(self.max_k, self.table.count - 1) + 1)
        fits = fit_kmeans(self._cloud(), k_values, starts=SWEEP_N_INIT, seed=self.seed)
        return {k: fits[0, k] for k in k_values}

    def _swept_centres(self, k: int) -> list[list[float]]:
        return sort_centres(self._sweep()[k].centres).tolist()

    @once
    def _centres(self, k: int) -> np.ndarray:
        return fit_kmeans(self._cloud(), [k], starts=self.starts, seed=self.seed)[
            0, k
        ].centres

    @once
    def _kmeans(self, k: int) -> Centres:
        if not k:
            return Centres((), np.empty((0, self.dimensions)))
        return self._numbered(Centres(range(k), self._centres(k)), k)

    @once
    def _mixture(self, k: int) -> Mixture:
        if not k:
            return Mixture(
                np.empty(0),
                np.empty((0, self.dimensions)),
                np.empty((0, self.dimensions, self.dimensions)),
            )
        return self._numbered(fit_mixtures(self._cloud(), {0: self._centres(k)})[0], k)

    @once
    def _dbscan(self, eps: float, min_samples: int) -> DBSCANModel:
        return fit_dbscan(self.table.points, self.dimensions, eps, min_samples)

    def _numbered(self, model: Centres | Mixture, k: int) -> Centres | Mixture:
        """Relabel the k clusters in order of their minimum location, with empty clusters last."""
        min_locations = (
            model.assign(self.table.points)
            .groupBy("cluster")
            .agg(F.min("location").alias("first"))
        )
        order = [
            row.cluster
            for row in min_locations.orderBy(F.asc_nulls_last("first"), "cluster").take(
                k
            )
        ]
        return model.reordered(order + sorted(set(range(k)) - set(order)))
