"""Tests for queries with no SQL equivalent, checked against brute force on sample and dirty data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pytest import approx

from placewise.columns import FEATURE_COLUMNS
from placewise.operators.clustering.mixture import Mixture
from placewise.operators.clustering.study import find_elbow
from placewise.operators.features import z_score_column_names
from placewise.queries import clusters
from tests import brute_force
from tests.brute_force import normalize_labels
from tests.building import create_dirty_data_folder, create_data_folder

Z_COLUMNS = z_score_column_names(FEATURE_COLUMNS)
REPORT_QUERIES = [
    f"cluster_report_{method}"
    for method in ("dbscan", "kmeans_auto", "kmeans_fixed", "mixture")
]
QUERIES = [
    *REPORT_QUERIES,
    "compare_cluster_methods",
    "cluster_method_agreement",
    "mixture_auto_memberships",
    "select_k_silhouette",
    "select_k_elbow",
    "inertia_curve",
    "pca_projection",
    "kmeans_warm_start",
    "kmeans_by_study_date",
    "cluster_transitions",
    "inertia_by_study_date",
    "mixture_by_study_date",
    "select_k_by_study_date",
    "compare_methods_by_study_date",
    "cluster_report_last_study_date",
    "kmeans_silhouette_profile",
    "pca_loadings",
    "feature_table",
    "feature_table_dated",
]


def run_all_queries(spark, data_dir):
    """Return each query's result, sorted by its first column. Queries run concurrently to save time."""

    def run_query(name):
        result = getattr(clusters, name)(spark, data_dir).toArrow().to_pandas()
        return result.sort_values(result.columns[0], ignore_index=True)

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(QUERIES, pool.map(run_query, QUERIES)))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def results(request, spark, sample_data, tmp_path_factory):
    return run_all_queries(
        spark,
        (
            sample_data
            if request.param == "sample"
            else create_dirty_data_folder(tmp_path_factory.mktemp("data"))
        ),
    )


@pytest.fixture(scope="module")
def vectors(results):
    return results["feature_table"][Z_COLUMNS].to_numpy()


@pytest.mark.parametrize("name", [*REPORT_QUERIES, "pca_projection"])
def test_pca_projection_matches_brute_force(results, vectors, name):
    coordinates, variance_ratios = brute_force.principal_components(vectors)
    assert results[name].location.tolist() == results["feature_table"].location.tolist()
    assert results[name][["pc1", "pc2"]].to_numpy() == approx(coordinates, abs=1e-8)
    assert results["pca_projection"][["pc1_share", "pc2_share"]].to_numpy()[
        0
    ] == approx(variance_ratios)


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_each_cluster_has_one_label_that_includes_its_size(results, name):
    for _, members in results[name].groupby("cluster"):
        (label,) = set(members.label)
        assert label.endswith(f" ({len(members)} places)")


@pytest.mark.parametrize(
    "name", ["cluster_report_kmeans_fixed", "cluster_report_kmeans_auto"]
)
def test_kmeans_reports(results, vectors, name):
    labels = results[name].cluster.to_numpy()
    assert labels.tolist() == normalize_labels(labels)
    assert results[name].silhouette.to_numpy() == approx(
        brute_force.silhouettes(vectors, labels).mean()
    )
    brute_force.assert_good_kmeans(vectors, labels)


@pytest.mark.parametrize("name", ["cluster_report_mixture", "mixture_auto_memberships"])
def test_mixtures(results, vectors, name):
    memberships = np.stack(results[name].memberships)
    labels = results[name].cluster.tolist()
    assert labels == memberships.argmax(axis=1).tolist() == normalize_labels(labels)
    brute_force.assert_converged_mixture(vectors, memberships)


def test_dbscan_report(results, vectors):
    report = results["cluster_report_dbscan"]
    assert (report.cluster.tolist(), report.is_core.tolist()) == brute_force.dbscan(
        vectors, 0.5, 3
    )


def test_inertia_curve_and_elbow(results, vectors):
    curve, (elbow_row,) = (
        results["inertia_curve"],
        results["select_k_elbow"].itertuples(),
    )
    assert curve.k.tolist() == list(range(1, 9))
    assert curve.inertia[0] == approx(vectors.size)
    for row in curve.itertuples():
        assert row.inertia == approx(
            brute_force.inertia(vectors, np.stack(row.centres))
        )
        assert row.inertia <= 1.02 * brute_force.median_inertia(vectors, row.k)
    assert elbow_row.inertias == approx(curve.inertia.to_numpy())
    assert elbow_row.best_k == find_elbow(elbow_row.inertias) == len(elbow_row.centres)


def test_auto_k_queries_select_k_with_highest_silhouette(results, vectors):
    scores = results["select_k_silhouette"]
    for row in scores.itertuples():
        labels = brute_force.pairwise_distances(vectors, np.stack(row.centres)).argmin(
            axis=1
        )
        assert row.silhouette == approx(brute_force.silhouettes(vectors, labels).mean())
    (chosen,) = scores[scores.is_chosen].itertuples()
    assert chosen.silhouette == scores.silhouette.max()
    assert chosen.silhouette == approx(
        results["mixture_auto_memberships"].kmeans_silhouette[0]
    )
    assert (
        {chosen.k}
        == set(results["cluster_report_kmeans_auto"].k)
        == set(results["mixture_auto_memberships"].k)
    )


def test_method_comparison_and_agreement_match_cluster_reports(results):
    labels = {
        "dbscan": results["cluster_report_dbscan"].cluster,
        "gmm": results["mixture_auto_memberships"].cluster,
        "kmeans": results["cluster_report_kmeans_auto"].cluster,
    }
    comparison = results["compare_cluster_methods"]
    assert dict(zip(comparison.method, comparison.n_clusters)) == {
        name: x.max() + 1 for name, x in labels.items()
    }
    assert comparison.silhouette.dropna().tolist() == approx(
        [results["cluster_report_kmeans_auto"].silhouette[0]]
    )

    same_cluster = {
        name: np.triu(np.equal.outer(x.values, x.values) & (x.values >= 0), 1)
        for name, x in labels.items()
    }
    assert len(results["cluster_method_agreement"]) == 3
    for row in results["cluster_method_agreement"].itertuples():
        assert (
            row.pairs_together_both
            == (same_cluster[row.method_a] & same_cluster[row.method_b]).sum()
        )


def test_warm_start(results, vectors):
    refitted = results["kmeans_warm_start"]
    groups = np.array(sorted(set(refitted.start_group) - {-1}))
    initial_centres = np.array(
        [vectors[refitted.start_group == group].mean(axis=0) for group in groups]
    )
    labels, centres = brute_force.lloyd(vectors, initial_centres)
    assert refitted.cluster.tolist() == groups[labels].tolist()
    assert refitted.distance.to_numpy() == approx(
        np.linalg.norm(vectors - centres[labels], axis=1)
    )


def test_kmeans_by_study_date(results):
    points = results["feature_table_dated"]
    fitted = results["kmeans_by_study_date"]
    assert set(fitted.date) == {
        date for date, rows in points.groupby("date") if len(rows) >= 4
    }
    for date, cluster_rows in fitted.sort_values("cluster").groupby("date"):
        vectors = points[points.date == date][Z_COLUMNS].to_numpy()
        centres = np.stack(cluster_rows.centre)
        assert centres.tolist() == sorted(centres.tolist())
        assert (
            cluster_rows.n_members.tolist()
            == np.bincount(
                brute_force.pairwise_distances(vectors, centres).argmin(axis=1)
            ).tolist()
        )
        assert cluster_rows.inertia.sum() == approx(
            brute_force.inertia(vectors, centres)
        )
        assert cluster_rows.inertia.sum() <= 1.02 * brute_force.median_inertia(
            vectors, 4
        )


def test_inertia_by_study_date(results):
    points = results["feature_table_dated"]
    curves = results["inertia_by_study_date"]
    assert set(curves.date) == set(points.date)
    for date, curve in curves.sort_values("k").groupby("date"):
        vectors = points[points.date == date][Z_COLUMNS].to_numpy()
        inertias = curve.inertia.tolist()
        assert curve.k[curve.is_elbow].tolist() == [find_elbow(inertias)]
        assert inertias[0] == approx(vectors.size)
        assert inertias[-1] <= 1.02 * brute_force.median_inertia(vectors, len(inertias))


def test_mixture_by_study_date(results):
    assert len(results["mixture_by_study_date"]) == len(results["feature_table_dated"])
    for _, rows in results["mixture_by_study_date"].groupby("date"):
        raw = rows[list(FEATURE_COLUMNS)].to_numpy()
        memberships = np.stack(rows.memberships)
        assert rows.cluster.tolist() == memberships.argmax(axis=1).tolist()
        brute_force.assert_converged_mixture(
            (raw - raw.mean(axis=0)) / raw.std(axis=0), memberships
        )


def test_last_study_date_report_matches_kmeans_cluster_sizes(results):
    fitted = results["kmeans_by_study_date"]
    report = results["cluster_report_last_study_date"]
    assert sorted(report.cluster.value_counts()) == sorted(
        fitted[fitted.date == fitted.date.max()].n_members
    )


def test_kmeans_silhouette_profile_matches_brute_force(results, vectors):
    profile = results["kmeans_silhouette_profile"]
    labels = results["cluster_report_kmeans_fixed"].cluster.to_numpy()
    assert profile.cluster.tolist() == labels.tolist()
    assert profile.silhouette.to_numpy() == approx(
        brute_force.silhouettes(vectors, labels)
    )


def test_pca_loadings_reproduce_projection(results, vectors):
    loadings = (
        results["pca_loadings"]
        .pivot(index="feature", columns="component", values="loading")
        .loc[list(FEATURE_COLUMNS)]
    )
    assert vectors @ loadings.to_numpy() == approx(
        results["pca_projection"][["pc1", "pc2"]].to_numpy()
    )


def test_transitions_are_complete_and_consistent_across_consecutive_dates(results):
    locations_by_date = {
        date: set(rows.location.dropna())
        for date, rows in results["feature_table_dated"].groupby("date")
    }
    dates = sorted(set(results["kmeans_by_study_date"].date))
    transitions = results["cluster_transitions"]
    expected = [
        (location, a, b)
        for a, b in zip(dates, dates[1:])
        for location in locations_by_date[a] & locations_by_date[b]
    ]
    assert sorted(
        zip(transitions.location, transitions.from_date, transitions.to_date)
    ) == sorted(expected)
    consecutive = transitions.merge(
        transitions, left_on=["location", "to_date"], right_on=["location", "from_date"]
    )
    assert consecutive.to_cluster_x.tolist() == consecutive.from_cluster_y.tolist()


def test_empty_tables_give_empty_results(spark, tmp_path):
    row_counts = {
        name: len(result)
        for name, result in run_all_queries(spark, create_data_folder(tmp_path)).items()
    }
    assert row_counts == dict.fromkeys(QUERIES, 0) | {"select_k_elbow": 1}


def group_vectors_by_date(results):
    vectors_by_date = {
        date: rows[Z_COLUMNS].to_numpy()
        for date, rows in results["feature_table_dated"].groupby("date")
    }
    return {
        date: vectors for date, vectors in vectors_by_date.items() if len(vectors) >= 3
    }


def mean_silhouette(vectors, centres):
    return brute_force.silhouettes(
        vectors,
        brute_force.pairwise_distances(vectors, np.stack(centres)).argmin(axis=1),
    ).mean()


def test_select_k_by_study_date(results):
    vectors_by_date = group_vectors_by_date(results)
    curves = results["select_k_by_study_date"].sort_values("k").groupby("date")
    assert set(curves.groups) == set(vectors_by_date)
    for date, curve in list(curves)[::2]:
        vectors = vectors_by_date[date]
        assert curve.k.tolist() == list(range(2, min(9, len(vectors))))
        assert curve.silhouette.tolist() == approx(
            [mean_silhouette(vectors, c) for c in curve.centres], abs=0.002
        )
        assert np.flatnonzero(curve.is_chosen).tolist() == [curve.silhouette.argmax()]
        centres = np.stack(curve.centres.iloc[-1])
        assert brute_force.inertia(
            vectors, centres
        ) <= 1.02 * brute_force.median_inertia(vectors, len(centres))


def test_compare_methods_by_study_date(results):
    vectors_by_date = group_vectors_by_date(results)
    comparison = results["compare_methods_by_study_date"].set_index(["date", "method"])
    curves = results["select_k_by_study_date"].sort_values("k").groupby("date")
    assert len(comparison) == 3 * len(vectors_by_date)
    for date, vectors in vectors_by_date.items():
        kmeans, gmm, dbscan = (
            comparison.loc[date, method] for method in ("kmeans", "gmm", "dbscan")
        )
        assert kmeans.n_points == gmm.n_points == dbscan.n_points == len(vectors)
        assert kmeans.k_scores == approx(curves.get_group(date).silhouette.to_numpy())
        assert kmeans.n_clusters == kmeans.k == gmm.k == 2 + kmeans.k_scores.argmax()
        assert kmeans.silhouette == approx(
            mean_silhouette(vectors, kmeans.centres), abs=0.002
        )

        mixture = Mixture(
            gmm.weights,
            np.stack(gmm.centres),
            np.stack(gmm.covariances).reshape(-1, 6, 6),
        )
        memberships, _ = mixture.posterior(vectors)
        updated_memberships, likelihood = brute_force.em_step(vectors, memberships)
        assert likelihood > brute_force.em_step(vectors, np.ones((len(vectors), 1)))[1]
        assert brute_force.em_step(vectors, updated_memberships)[1] - likelihood < 0.05
        assert gmm.n_clusters == len(set(memberships.argmax(axis=1)))
        assert dbscan.n_clusters == max(brute_force.dbscan(vectors, 0.5, 3)[0]) + 1
        assert (
            dbscan.centres is None and kmeans.weights is None and gmm.k_scores is None
        )
