"""Cluster each date's points independently and track locations across clusters over time."""

import datetime
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import nearest_centre
from placewise.operators.clustering.cloud import Cloud
from placewise.operators.clustering.density import fit_dbscan
from placewise.operators.clustering.kmeans import fit_kmeans, sort_centres
from placewise.operators.clustering.mixture import assign_memberships, fit_mixtures
from placewise.operators.clustering.separation import estimate_mean_silhouettes
from placewise.operators.clustering.study import MAX_K, SWEEP_N_INIT, find_elbow
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import lookup
from placewise.plans.parallel import once

_CENTRES_SCHEMA = "centres array<array<double>>"


class DailyClusterAnalysis:
    """Per-date clustering, with k selected separately for each date. Dates with fewer than three points are skipped.

    Each clustering method returns the points with their `cluster`, and a model DataFrame with one row per date.
    """

    def __init__(self, points: DataFrame, dimensions: int, max_k: int = MAX_K):
        self.points = points
        self.dimensions = dimensions
        self.max_k = max_k
        self.spark = points.sparkSession

    def silhouette_curves(self) -> DataFrame:
        """Return the mean `silhouette`, `is_chosen` flag and `centres` for each `date` and each `k` from 2."""
        (centres, scores), best_ks = self._sweep(), self._best_ks()
        rows = [
            (
                _cohort_to_date(day),
                k,
                scores[day][k],
                k == best_ks[day],
                day_centres.tolist(),
            )
            for (day, k), day_centres in centres.items()
        ]
        return create_small_dataframe(
            self.spark,
            rows,
            f"date date, k int, silhouette double, is_chosen boolean, {_CENTRES_SCHEMA}",
        )

    def kmeans(self) -> tuple[DataFrame, DataFrame]:
        """Refit k-means with the selected k. Each model has `k`, the sweep's `k_scores`, `silhouette` and `centres`."""
        (_, scores), refits = self._sweep(), self._refits()
        rows = [
            (
                _cohort_to_date(day),
                k,
                list(scores[day].values()),
                silhouette,
                refits[day, k].tolist(),
            )
            for (day, k), silhouette in estimate_mean_silhouettes(
                self._cloud(), refits
            ).items()
        ]
        schema = f"date date, k int, k_scores array<double>, silhouette double, {_CENTRES_SCHEMA}"
        models_df = create_small_dataframe(self.spark, rows, schema)
        return (
            assign_clusters_by_date(
                self.points, self.dimensions, models_df.select("date", "centres")
            ),
            models_df,
        )

    def mixtures(self) -> tuple[DataFrame, DataFrame]:
        """Fit Gaussian mixtures with the selected k.

        Each model has `k`, `centres`, `weights` and `covariances`. Covariance matrices are flattened in row-major order.
        """
        mixtures_by_day = fit_mixtures(
            self._cloud(),
            {day: centres for (day, _), centres in self._refits().items()},
        )
        rows = [
            (
                _cohort_to_date(day),
                len(m.weights),
                m.means.tolist(),
                m.weights.tolist(),
                [c.ravel() for c in m.covariances],
            )
            for day, m in mixtures_by_day.items()
        ]
        schema = f"date date, k int, {_CENTRES_SCHEMA}, weights array<double>, covariances array<array<double>>"
        return assign_memberships(
            self._on(mixtures_by_day), mixtures_by_day, F.unix_date("date")
        ), create_small_dataframe(self.spark, rows, schema)

    def dbscan(self) -> tuple[DataFrame, DataFrame]:
        """Run DBSCAN with the default settings. The model DataFrame has only a `date` column."""
        days = [day for day, count in self._cloud().cohorts.items() if count >= 3]
        assigned_df = fit_dbscan(
            self._on(days), self.dimensions, cohort=F.unix_date("date")
        ).assign(self._on(days))
        return assigned_df, create_small_dataframe(
            self.spark, [(_cohort_to_date(day),) for day in days], "date date"
        )

    def _on(self, days: Iterable[int]) -> DataFrame:
        return self.points.filter(F.unix_date("date").isin(list(days)))

    @once
    def _cloud(self) -> Cloud:
        return _cloud(self.points, self.dimensions)

    @once
    def _sweep(self) -> tuple[dict[tuple, np.ndarray], dict[int, dict[int, float]]]:
        """Return the centres keyed by (day, k), and each day's silhouette scores keyed by k."""
        ks = {
            day: range(2, min(self.max_k + 1, count))
            for day, count in self._cloud().cohorts.items()
        }
        fits = fit_kmeans(self._cloud(), ks, starts=SWEEP_N_INIT)
        centres = {key: sort_centres(fit.centres) for key, fit in fits.items()}
        scores = defaultdict(dict)
        for (day, k), score in estimate_mean_silhouettes(
            self._cloud(), centres
        ).items():
            scores[day][k] = score
        return centres, scores

    def _best_ks(self) -> dict[int, int]:
        _, scores = self._sweep()
        return {
            day: max(scores_by_k, key=scores_by_k.get)
            for day, scores_by_k in scores.items()
        }

    @once
    def _refits(self) -> dict[tuple, np.ndarray]:
        fits = fit_kmeans(
            self._cloud(), {day: [k] for day, k in self._best_ks().items()}
        )
        return {key: sort_centres(fit.centres) for key, fit in fits.items()}


def fit_centres_by_date(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Fit k-means for each `date` with at least k points and return the sorted `centres` of its non-empty clusters."""
    fits = fit_kmeans(_cloud(points, dimensions), [k])
    rows = [
        (_cohort_to_date(day), sort_centres(fit.centres[fit.sizes > 0]).tolist())
        for (day, _), fit in fits.items()
    ]
    return create_small_dataframe(
        points.sparkSession, rows, f"date date, {_CENTRES_SCHEMA}"
    )


def assign_clusters_by_date(
    points: DataFrame, dimensions: int, centres_df: DataFrame
) -> DataFrame:
    """Add `cluster`, the index of the nearest of that date's `centres`, and the `squared_distance` to it."""
    nearest = F.inline(F.array(nearest_centre("vector", "centres", dimensions))).alias(
        "squared_distance", "cluster"
    )
    return lookup(points, centres_df, ["date"]).select(*points.columns, nearest)


def compute_inertia_by_date(
    points: DataFrame, dimensions: int, max_k: int = MAX_K
) -> DataFrame:
    """Return each date's elbow curve: `inertia` and `is_elbow` for each `k` up to `max_k` and below its point count."""
    cloud = _cloud(points, dimensions)
    fits = fit_kmeans(cloud, range(1, max_k + 1), starts=SWEEP_N_INIT)
    rows = []
    for day, count in cloud.cohorts.items():
        curve = [fits[day, k].inertia for k in range(1, min(max_k + 1, count))]
        rows += [
            (_cohort_to_date(day), k, inertia, k == find_elbow(curve))
            for k, inertia in enumerate(curve, start=1)
        ]
    return create_small_dataframe(
        points.sparkSession, rows, "date date, k int, inertia double, is_elbow boolean"
    )


def fit_mixtures_by_date(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Fit a mixture for each date with at least k points and return those points with `memberships` and `cluster`.

    Components keep the IDs of their initial k-means centres, which are sorted as in `fit_centres_by_date`.
    """
    cloud = _cloud(points, dimensions)
    initial_centres = {
        day: sort_centres(fit.centres)
        for (day, _), fit in fit_kmeans(cloud, [k]).items()
    }
    day = F.unix_date("date")
    return assign_memberships(
        points.filter(day.isin(list(initial_centres))),
        fit_mixtures(cloud, initial_centres),
        day,
    )


def transitions(assigned_df: DataFrame, k: int) -> DataFrame:
    """Compute each non-null location's cluster transitions between consecutive clustered dates.

    Each date's cluster IDs are aligned with the previous date's, using the matching that keeps the most
    locations in the same cluster. A location with several rows on a date counts once, in its most frequent
    cluster. Returns one row per location and pair of consecutive dates on which it is present:
    `location`, `from_date`, `to_date`, `from_cluster`, `to_cluster` and `moved`.
    """
    spark = assigned_df.sparkSession
    modal_clusters_df = assigned_df.groupBy("date", "location").agg(
        F.mode("cluster", deterministic=True).alias("cluster")
    )
    locations_df = checkpoint(modal_clusters_df)
    dates = [
        day
        for (day,) in locations_df.select("date").distinct().orderBy("date").collect()
    ]

    location_window = Window.partitionBy("location").orderBy("date")
    transitions_df = locations_df.filter(F.col("location").isNotNull()).select(
        "location",
        F.lag("date").over(location_window).alias("from_date"),
        F.col("date").alias("to_date"),
        F.lag("cluster").over(location_window).alias("was"),
        F.col("cluster").alias("now"),
    )
    date_pairs_df = create_small_dataframe(
        spark, zip(dates, dates[1:]), "from_date date, to_date date"
    )
    transitions_df = checkpoint(
        transitions_df.join(F.broadcast(date_pairs_df), ["from_date", "to_date"])
    )

    overlaps = defaultdict(lambda: np.zeros((k, k), dtype=np.int64))
    for day, to_cluster, from_cluster, count in (
        transitions_df.groupBy("to_date", "now", "was").count().collect()
    ):
        overlaps[day][to_cluster, from_cluster] = count
    previous_ids, id_mapping = list(range(k)), []
    for day in dates[1:]:
        aligned_ids = [
            previous_ids[from_cluster]
            for from_cluster in solve_linear_assignment(overlaps[day])
        ]
        id_mapping.append((day, previous_ids, aligned_ids))
        previous_ids = aligned_ids
    id_mapping = create_small_dataframe(
        spark, id_mapping, "to_date date, before array<int>, after array<int>"
    )
    return transitions_df.join(F.broadcast(id_mapping), "to_date").selectExpr(
        "location",
        "from_date",
        "to_date",
        "before[was] AS from_cluster",
        "after[now] AS to_cluster",
        "before[was] != after[now] AS moved",
    )


def solve_linear_assignment(overlap: np.ndarray) -> tuple[int, ...]:
    """Return the column matched to each row in a maximum-weight matching of a square count matrix.

    Rows are added one at a time, each along the maximum-gain augmenting path to an unmatched column.
    """
    matched_columns = np.empty(0, np.int64)
    for row, gains in enumerate(overlap):
        reassignment_gains = (
            overlap[:row] - overlap[np.arange(row), matched_columns][:, None]
        )
        predecessors = np.full(len(overlap), row)
        for _ in range(row):
            path_gains = gains[matched_columns, None] + reassignment_gains
            is_better = path_gains.max(axis=0) > gains
            if not is_better.any():
                break
            gains = np.maximum(gains, path_gains.max(axis=0))
            predecessors = np.where(is_better, path_gains.argmax(axis=0), predecessors)
        unmatched_columns = np.setdiff1d(np.arange(len(overlap)), matched_columns)
        column = unmatched_columns[gains[unmatched_columns].argmax()]
        matched_columns = np.append(matched_columns, -1)
        while column >= 0:
            path_row = predecessors[column]
            matched_columns[path_row], column = column, matched_columns[path_row]
    return tuple(matched_columns.tolist())


def _cloud(points: DataFrame, dimensions: int) -> Cloud:
    return Cloud.of(points, dimensions, F.unix_date("date"))


def _cohort_to_date(cohort: int) -> datetime.date:
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=cohort)
