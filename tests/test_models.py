import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from placewise.operators.clustering import cloud as cloud_module
from placewise.operators.clustering import kmeans
from placewise.operators.clustering.cloud import Cloud
from placewise.operators.clustering.kd_leaves import (
    KDTreeLeaves,
    compute_cluster_totals,
    compute_kd_order,
)
from placewise.operators.clustering.kmeans import (
    Centres,
    Fit,
    fit_kmeans,
    sort_centres,
    refit_from_centres,
)
from placewise.operators.clustering.mixture import Mixture, fit_mixtures
from placewise.operators.clustering.study import ClusterAnalysis, Method, find_elbow
from placewise.plans.arrays import centre_distances
from tests import brute_force
from tests.brute_force import normalize_labels, collect_column
from tests.building import make_blobs, make_feature_table, make_points_df
from tests.comparing import collect_sorted_rows


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force the large-data code paths: use far fewer anchors than points and merge partial sums with a shuffle."""
    monkeypatch.setattr(kmeans, "ANCHORS", 40)
    monkeypatch.setattr(cloud_module, "MAX_PARTIALS_COLLECTED", 1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_inertia_matches_known_values_in_one_dimension(spark):
    fits = fit_kmeans(Cloud.of(make_points_df(spark, [0, 1, 4, 6]), 1), [1, 2, 3, 5])
    assert {k: fit.inertia for (_, k), fit in fits.items()} == approx(
        {1: 22.75, 2: 2.5, 3: 0.5}
    )


def test_kmeans_weights_outliers_and_duplicates_correctly(spark, as_if_large):
    blobs, _ = make_blobs([1000, 700, 300], spread=4)
    vectors = np.vstack([blobs, np.full((2, 6), 900.0), np.tile(blobs[0], (1000, 1))])
    fit = fit_kmeans(Cloud.of(make_points_df(spark, vectors), 6), [4])[0, 4]
    assert sort_centres(fit.centres)[-1] == approx([900] * 6)
    assert fit.inertia == approx(brute_force.inertia(vectors, fit.centres))
    brute_force.assert_good_kmeans(
        vectors, brute_force.pairwise_distances(vectors, fit.centres).argmin(axis=1)
    )


def test_fits_do_not_depend_on_row_order(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "ANCHORS", 200)
    points_df = make_points_df(spark, np.random.default_rng(0).normal(size=(600, 3)))
    original_fit, reordered_fit = (
        fit_kmeans(Cloud.of(df, 3), [3])[0, 3]
        for df in (points_df, points_df.orderBy(F.desc("location")))
    )
    assert original_fit.centres == approx(reordered_fit.centres)


@pytest.mark.parametrize("places", [2_000, 60_000])
def test_kmeans_is_robust_to_one_extreme_outlier(spark, places):
    raw = np.vstack(
        [np.random.default_rng(0).uniform(1, 100, (places, 6)), np.full(6, 1e15)]
    )
    vectors = (raw - raw.mean(axis=0)) / raw.std(axis=0)

    fit = fit_kmeans(Cloud.of(make_points_df(spark, vectors), 6), [3], starts=10)[0, 3]

    labels = brute_force.pairwise_distances(vectors, fit.centres).argmin(axis=1)
    assert np.bincount(labels).tolist() == fit.sizes.tolist() and fit.sizes.all()
    assert fit.inertia == approx(
        brute_force.inertia(vectors, fit.centres), rel=1e-6, abs=0
    )
    # The optimal two-centre fit halves the uniform cube along one axis, leaving 5.25 / 6 of the total variance.
    assert (
        fit.inertia
        <= 1.02 * 5.25 / 6 * places * (raw[:-1].var(axis=0) / raw.var(axis=0)).sum()
    )


@pytest.mark.parametrize("seed", range(12))
def test_kd_tree_assignment_matches_pointwise_assignment_including_ties(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 3, (rng.choice([1, 17, 900]), 1 + seed % 4)).round(seed % 2)
    weights = rng.integers(1, 1_000, len(vectors)).astype(float)
    centres = rng.choice(vectors, 5)[[0, 0, 1, 2, 3, 4]]
    expected = compute_cluster_totals(
        centres, centre_distances(vectors, centres).argmin(axis=0), vectors, weights
    )
    for order in (compute_kd_order(vectors), rng.permutation(len(vectors))):
        assert KDTreeLeaves(vectors[order], weights[order]).assignment_totals(
            centres
        ) == approx(expected, rel=1e-9, abs=1e-7)


def test_materialized_cloud_is_partitioned_and_prunes_over_half_of_distance_evaluations(
    spark,
):
    rng = np.random.default_rng(0)
    raw = np.exp(
        rng.normal(size=(20_000, 2)) @ rng.normal(0, 0.5, (2, 6))
        + rng.normal(0, 0.3, (20_000, 6))
    )
    cloud = Cloud.of(
        make_points_df(spark, (raw - raw.mean(axis=0)) / raw.std(axis=0)), 6
    )

    def count_evaluations(centres, vectors, weights):
        (leaves := KDTreeLeaves(vectors, weights)).assignment_totals(centres)
        return np.array([float(leaves.evaluations)])

    fits = fit_kmeans(cloud, [2, 8], starts=1, max_passes=3)
    counts = cloud.total(
        count_evaluations, {key: fit.centres for key, fit in fits.items()}
    )

    assert cloud.partitions == min(5, spark.sparkContext.defaultParallelism)
    assert all(count < 20_000 * k / 2 for (_, k), count in counts.items())


def test_single_cohort_aggregation_uses_all_partitions_and_skips_other_cohorts(
    spark, monkeypatch
):
    monkeypatch.setattr(cloud_module, "FEWEST_SITES_PER_TASK", 10)
    monkeypatch.setattr(cloud_module, "task_count", lambda *_: 4)
    cohorts = np.repeat(range(4), 200)
    vectors = np.random.default_rng(0).uniform(size=(800, 2)) + cohorts[:, None]
    cloud = Cloud.of(
        make_points_df(spark, vectors, cohorts.tolist()), 2, F.col("cluster")
    )

    def prepare(cohort_vectors, weights):
        if (cohort_vectors // 1 != 2).any():
            raise ValueError("Another cohort was prepared.")
        return lambda _: np.array([1, weights.sum()])

    assert (
        collect_sorted_rows(
            cloud.sites.groupBy("cohort", F.spark_partition_id()).count(), "count"
        )
        == [(50,)] * 16
    )
    assert cloud.total_prepared(prepare, {(2,): None})[2,].tolist() == [4, 200]


def test_empty_cluster_is_reseeded_at_farthest_point_if_available():
    centres = np.array([[0.0], [0.0]])
    fit = Fit(centres, centres, np.array([3, 0]), 14.0)
    reseeded = fit.reseeded(np.array([[-1.0], [3.0], [-2.0]]))
    assert reseeded.means.tolist() == [[0], [3]] and not reseeded.has_settled(1e-4)
    assert fit.reseeded(np.zeros((1, 1))).has_settled(1e-4)


def test_kmeans_logs_non_convergence_at_max_passes(spark, caplog):
    fit_kmeans(
        Cloud.of(
            make_points_df(spark, np.random.default_rng(0).normal(size=(300, 3))), 3
        ),
        [4],
        max_passes=1,
    )
    assert "had not settled" in caplog.text


@pytest.mark.parametrize("at_once", [100, 1])
def test_cohorts_are_fitted_separately(spark, monkeypatch, at_once):
    monkeypatch.setattr(cloud_module, "COHORTS_AT_ONCE", at_once)
    points_df = make_points_df(
        spark, [0, 2, 10, 100, 300, 302, 7], clusters=[1, 1, 1, 2, 2, 2, 3]
    )
    fits = fit_kmeans(Cloud.of(points_df, 1, F.col("cluster")), [2])
    assert {key: sorted(fit.centres.ravel()) for key, fit in fits.items()} == {
        (1, 2): [1, 10],
        (2, 2): [100, 301],
    }


@pytest.mark.parametrize("max_passes", [300, 2])
def test_warm_start_matches_lloyd_and_preserves_cluster_ids(spark, max_passes):
    vectors = np.random.default_rng(1).normal(size=(150, 2))
    initial_centres = Centres(
        [0, 3, 4, 10], np.array([[0.1, 0], [0.1, 0], [0, 0.2], [50, 50]])
    )
    labels, centres = brute_force.lloyd(vectors, initial_centres.vectors, max_passes)
    refitted_df = refit_from_centres(
        make_points_df(spark, vectors), initial_centres, max_passes
    )
    assert collect_column(refitted_df, "cluster").tolist() == [
        initial_centres.numbers[label] for label in labels
    ]
    assert collect_column(refitted_df, "distance") == approx(
        np.linalg.norm(vectors - centres[labels], axis=1)
    )


def test_warm_start_without_centres_returns_no_rows(spark):
    points_df = make_points_df(spark, [1, 2], clusters=[-1, -1])
    assert refit_from_centres(points_df, Centres.of_groups(points_df, 1)).isEmpty()


@pytest.mark.parametrize(
    "curve, k",
    [([100, 60, 30, 25, 22], 3), ([100, 80, 60, 40], 2), ([9, 1], 2), ([], 2)],
)
def test_find_elbow(curve, k):
    assert find_elbow(curve) == k


def test_all_methods_recover_true_clusters_numbered_by_first_member(spark):
    vectors, true_labels = make_blobs([60, 45, 30, 15], spread=0.02, dimensions=4)
    analysis = ClusterAnalysis(make_feature_table(spark, vectors))
    assert analysis.best_k() == 4
    for method in ("kmeans", "gmm", "dbscan"):
        assert collect_column(
            analysis.assigned(Method(method)), "cluster"
        ).tolist() == normalize_labels(true_labels)


def test_mixture_separates_overlapping_anisotropic_clusters_on_held_out_points(
    spark, as_if_large
):
    rng = np.random.default_rng(5)
    true_labels = rng.integers(0, 2, 4000)
    vectors = rng.normal(size=(4000, 2)) * np.where(
        true_labels[:, None], [5, 0.1], [0.1, 3]
    )
    vectors[:, 0] += 6 * true_labels
    cloud = Cloud.of(make_points_df(spark, vectors[:3000]), 2)
    mixture = Mixture.from_table(
        fit_mixtures(cloud, {0: fit_kmeans(cloud, [2])[0, 2].centres})[0].to_table(
            spark
        )
    )
    matches = (
        collect_column(mixture.assign(make_points_df(spark, vectors[3000:])), "cluster")
        == true_labels[3000:]
    )
    assert max(matches.mean(), 1 - matches.mean()) > 0.98
    brute_force.assert_converged_mixture(
        vectors[:3000], mixture.posterior(vectors[:3000])[0]
    )


def test_identical_points_form_one_cluster(spark):
    analysis = ClusterAnalysis(make_feature_table(spark, [(3, 3)] * 5))
    scores = collect_sorted_rows(
        analysis.silhouette_curve(), "k", "silhouette", "is_chosen"
    )
    assert scores == [(2, -1, True), (3, -1, False), (4, -1, False)]
    assert (
        collect_sorted_rows(analysis.assigned(Method("kmeans", 4)), "cluster")
        == [(0,)] * 5
    )
    assert collect_column(analysis.assigned(Method("gmm", 4)), "memberships") == approx(
        np.tile([1, 0, 0, 0], (5, 1))
    )
    assert collect_sorted_rows(
        analysis.projection().apply(analysis.table.points), "pc1", "pc2", "pc1_share"
    )[0] == (0, 0, None)


def test_two_points_are_too_few_to_select_k(spark):
    analysis = ClusterAnalysis(make_feature_table(spark, [1, 2]))
    assert collect_sorted_rows(analysis.inertia_curve(), "k", "inertia") == [(1, 2)]
    assert collect_sorted_rows(analysis.elbow_choice()) == [(2, (), ())]
    assert analysis.silhouette_curve().isEmpty()
    assert all(
        analysis.assigned(config).isEmpty()
        for config in (Method("kmeans"), Method("gmm"), Method("kmeans", 4))
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"name": "spectral"},
        {"name": "kmeans", "k": 0},
        {"name": "gmm", "k": 2.5},
        {"name": "kmeans", "eps": 0.3},
        {"name": "dbscan", "k": 4},
        {"name": "dbscan", "eps": 0},
        {"name": "dbscan", "eps": float("nan")},
        {"name": "dbscan", "min_samples": 0},
    ],
)
def test_invalid_clustering_config_raises_value_error(settings):
    with pytest.raises(ValueError):
        Method(**settings)
