"""Tests for silhouette scores, clustering agreement metrics and cluster transitions over time."""

from itertools import combinations, permutations, product

import numpy as np
import pytest
from pytest import approx

from placewise.operators.clustering import separation, silhouette
from placewise.operators.clustering.agreement import compute_agreement_metrics
from placewise.operators.clustering.balls import (
    BallTrees,
    Branching,
    estimate_tree_bytes,
)
from placewise.operators.clustering.cloud import Cloud
from placewise.operators.clustering.over_time import (
    solve_linear_assignment,
    transitions,
)
from placewise.operators.clustering.study import ClusterAnalysis, Method
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint
from tests import brute_force
from tests.brute_force import collect_column
from tests.building import make_blobs, day, make_feature_table, make_points_df
from tests.comparing import collect_sorted_rows


def test_silhouettes_use_unsquared_distances(spark):
    profile_df = silhouette.compute_silhouette_profile(
        make_points_df(spark, [0, 1, 4, 6], clusters=[0, 0, 1, 1])
    )
    assert collect_column(profile_df, "silhouette") == approx(
        [0.8, 0.75, 0.4286, 0.6364], abs=1e-4
    )
    assert collect_column(profile_df, "sort_position").tolist() == [1, 0, 0, 1]
    assert collect_column(profile_df, "overall_mean") == approx([0.6537] * 4, abs=1e-4)


@pytest.mark.parametrize("unpruned_pairs, tile_sites", [(10**9, 40), (0, 4)])
def test_tiled_silhouettes_match_brute_force_with_duplicates_and_singletons(
    spark, monkeypatch, unpruned_pairs, tile_sites
):
    monkeypatch.setattr(silhouette, "TILE_CENTROIDS", tile_sites)
    monkeypatch.setattr(silhouette, "UNPRUNED_PAIRS", unpruned_pairs)
    monkeypatch.setattr(silhouette, "TILE_PROBES", 30)
    monkeypatch.setattr(silhouette, "TILE_SITES", tile_sites)
    blobs, true_labels = make_blobs([80, 50, 20], spread=8)
    vectors = np.vstack([blobs, np.tile(blobs[0], (70, 1)), np.full((5, 6), 33.3)])
    labels = np.concatenate([true_labels - 1, [0] * 70, [5, 5, 6, 6, 10]])
    profile_df = silhouette.compute_silhouette_profile(
        make_points_df(spark, vectors, labels.tolist())
    )
    assert collect_column(profile_df, "silhouette") == approx(
        brute_force.silhouettes(vectors, labels), abs=1e-9
    )


def test_candidate_pruning_is_exact_for_tight_wide_nested_and_singleton_clusters(
    spark, monkeypatch
):
    for name, value in {
        "UNPRUNED_PAIRS": 0,
        "FEW_CLUSTERS": 0,
        "TILE_PROBES": 100,
        "TILE_CENTROIDS": 50,
    }.items():
        monkeypatch.setattr(silhouette, name, value)
    candidate_dfs = []
    original_fn = silhouette._lot_by_lot
    monkeypatch.setattr(
        silhouette,
        "_lot_by_lot",
        lambda *args: candidate_dfs.append(args[1]) or original_fn(*args),
    )
    rng = np.random.default_rng(0)
    sizes = [400, 30, 1, 1, *[8] * 116]
    spreads = [25, 0, 0, 0, *rng.choice([1e-9, 0.3, 1.5], 116)]
    centres = rng.uniform(0, 100, (120, 2))[[0, 0, 2, 2, *range(4, 120)]]
    labels = np.repeat(range(120), sizes)
    vectors = (
        centres[labels]
        + rng.normal(size=(len(labels), 2)) * np.array(spreads)[labels, None]
    )
    vectors[-1] = -500

    profile_df = silhouette.compute_silhouette_profile(
        make_points_df(spark, vectors, labels.tolist())
    )

    assert collect_column(profile_df, "silhouette") == approx(
        brute_force.silhouettes(vectors, labels), abs=1e-9
    )
    assert len(candidate_dfs) == 2 and candidate_dfs[0].count() < 120**2 / 10


def test_single_cluster_has_no_silhouette(spark):
    points_df = make_points_df(spark, [0, 1, 4], clusters=[2, 2, 2])
    assert silhouette.compute_silhouette_profile(points_df).isEmpty()
    assert silhouette.estimate_cluster_silhouettes(points_df).isEmpty()


def test_sampled_means_are_close_and_small_clusters_stay_exact(spark):
    vectors, labels = make_blobs([1500, 700, 3], spread=6)
    points_df = make_points_df(spark, vectors, labels.tolist())
    exact = brute_force.silhouettes(vectors, labels)
    estimates = collect_sorted_rows(
        silhouette.estimate_cluster_silhouettes(points_df, probes_per_cluster=300)
    )
    expected = [
        (c, sum(labels == c), exact[labels == c].mean(), exact.mean()) for c in range(3)
    ]
    assert estimates == [approx(row, abs=0.02) for row in expected]
    assert estimates[2][2] == approx(exact[labels == 2].mean())


def test_silhouette_estimate_prunes_distant_clusters(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = 10.0 * np.array(
        list(product(range(20), range(10), range(10)))
    ) + rng.uniform(-2, 2, (2_000, 3))
    groups = centres[:, None] + rng.normal(0, 0.7, (2_000, 50, 3))
    pair_dfs = []
    original_fn = silhouette._distance_sums
    monkeypatch.setattr(
        silhouette,
        "_distance_sums",
        lambda *args: pair_dfs.append(checkpoint(original_fn(*args))) or pair_dfs[0],
    )

    estimates_df = silhouette.estimate_cluster_silhouettes(
        make_points_df(spark, np.vstack(groups), np.repeat(range(2_000), 50).tolist())
    )

    centroid_comparisons = 100_000 * 2_000
    point_comparisons = pair_dfs[0].groupBy().sum("members").first()[0]
    assert centroid_comparisons + point_comparisons < 0.03 * 100_000**2
    for cluster, score in collect_sorted_rows(
        estimates_df, "cluster", "mean_silhouette"
    )[::200]:
        sums = (
            brute_force.pairwise_distances(groups[cluster], np.vstack(groups))
            .reshape(50, 2_000, 50)
            .sum(axis=2)
        )
        a = sums[:, cluster] / 49
        b = np.delete(sums, cluster, axis=1).min(axis=1) / 50
        assert score == approx(((b - a) / np.maximum(a, b)).mean())


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"FEW_POINTS": 0, "FIRST_SPLITS": 16},
        {"FEW_POINTS": 0, "FIRST_SPLITS": 1, "TREE_BYTES": 40_000},
    ],
    ids=[
        "few points",
        "trees that start too coarse",
        "trees that would grow too large",
    ],
)
def test_silhouette_bounds_are_tight_and_contain_exact_mean(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(separation, name, value)
    tiled_calls = []
    original_fn = separation._in_tiles
    monkeypatch.setattr(
        separation,
        "_in_tiles",
        lambda *args: tiled_calls.append(args) or original_fn(*args),
    )
    vectors = np.vstack(
        [
            np.random.default_rng(0).lognormal(size=(1500, 4)),
            np.ones((500, 4)),
            np.full((1, 4), 90),
        ]
    )
    fits = {
        (0, "many"): vectors[[0, 1, 2, 3, 3, -1]],
        (0, "two"): vectors[:2],
        (0, "one"): vectors[[0, 0]],
    }

    bounds = separation.compute_silhouette_bounds(
        Cloud.of(make_points_df(spark, vectors), 4), fits, tolerance=0.004
    )

    assert bool(tiled_calls) == ("TREE_BYTES" in limits)
    assert bounds.pop((0, "one")).tolist() == [-1, -1]
    for key, (low, high) in bounds.items():
        exact = brute_force.silhouettes(
            vectors, brute_force.pairwise_distances(vectors, fits[key]).argmin(axis=1)
        ).mean()
        assert low - 1e-9 <= exact <= high + 1e-9 and high - low <= 0.008


def test_silhouette_bounds_avoid_all_pairs_fallback_with_twenty_features(
    spark, monkeypatch
):
    monkeypatch.setattr(
        separation, "_in_tiles", lambda *_: pytest.fail("All pairs were compared.")
    )
    rng = np.random.default_rng(0)
    raw = np.exp(
        rng.normal(size=(5_000, 4)) @ rng.normal(0, 0.3, (4, 20))
        + rng.normal(0, 0.3, (5_000, 20))
    )
    vectors = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    fits = {(0, 2): vectors[:2], (0, 6): vectors[:6]}

    bounds = separation.compute_silhouette_bounds(
        Cloud.of(make_points_df(spark, vectors), 20), fits
    )

    labels = [
        brute_force.pairwise_distances(vectors, centres).argmin(axis=1)
        for centres in fits.values()
    ]
    for (low, high), exact in zip(
        bounds.values(), brute_force.silhouettes_in_blocks(vectors, *labels)
    ):
        assert low - 1e-9 <= exact.mean() <= high + 1e-9 and high - low <= 0.02


@pytest.mark.parametrize("dimensions", [1, 6, 9, 22, 60])
def test_tree_refinement_stops_at_memory_limit(dimensions):
    split_counts = [0]
    while splits := separation._next_split_count(split_counts[-1], 8, dimensions):
        assert (
            split_counts[-1] < splits
            and estimate_tree_bytes(8, splits, dimensions) <= separation.TREE_BYTES
        )
        split_counts.append(splits)
    assert (
        estimate_tree_bytes(8, split_counts[-1] + 1, dimensions) > separation.TREE_BYTES
    )


@pytest.mark.parametrize(
    "shape", ["round", "lattice", "heavy tails", "one absurd value"]
)
def test_ball_tree_node_bounds_contain_exact_distance_sums(shape):
    for rng in map(np.random.default_rng, range(40)):
        noise = rng.normal(size=(rng.integers(2, 80), rng.integers(1, 7)))
        with_outlier = np.vstack([0.004 + 1e-13 * noise, 240 + 0 * noise[:1]])
        vectors = {
            "round": noise,
            "lattice": noise.round(),
            "heavy tails": noise**5,
        }.get(shape, with_outlier)
        weights = rng.choice([1.0, 1, 1, 2, 1_000], len(vectors))
        step = rng.integers(1, 4)
        branching = Branching.over(vectors[::step], weights[::step], vectors[:2], 20)
        trees = BallTrees.of(
            branching, *map(np.array, zip(*branching.measure(vectors, weights)))
        )
        exact = np.zeros((len(trees.sizes), len(vectors)))
        for rows, nodes in branching.descend(vectors):
            np.add.at(
                exact,
                nodes,
                brute_force.pairwise_distances(vectors[rows], vectors)
                * weights[rows, None],
            )

        bounds = trees.distance_sums(np.arange(len(exact)), vectors)

        tolerance = 1e-9 * exact + 1e-4 * (trees.sizes * trees.radii)[:, None]
        assert (bounds[:, 0] <= exact + tolerance).all() and (
            exact <= bounds[:, 1] + tolerance
        ).all()


@pytest.mark.parametrize("shape", ["round", "lattice", "heavy tails", "tight crowds"])
def test_batched_polynomial_bounds_contain_exact_distance_sums(shape):
    for rng in map(np.random.default_rng, range(20)):
        noise = rng.normal(size=(400, rng.integers(1, 7)))
        dense_clusters = (
            noise[:5].repeat(80, axis=0)
            + noise * np.logspace(-12, -1, 5).repeat(80)[:, None]
        )
        vectors = {
            "round": noise,
            "lattice": noise.round(),
            "heavy tails": noise**5,
        }.get(shape, dense_clusters)
        weights = rng.choice([1.0, 1, 1, 2, 1_000], len(vectors))
        branching = Branching.over(vectors[::2], weights[::2], vectors[:2], 100)
        trees = BallTrees.of(
            branching, *map(np.array, zip(*branching.measure(vectors, weights)))
        )
        exact = np.zeros((len(trees.sizes), len(vectors)))
        distances = brute_force.pairwise_distances(vectors, vectors) * weights[:, None]
        for rows, nodes in branching.descend(vectors):
            np.add.at(exact, nodes, distances[rows])

        bounds, _ = trees._sums_by_polynomials(np.arange(len(exact)), vectors)

        tolerance = 1e-9 * exact + 1e-4 * (trees.sizes * trees.radii)[:, None]
        assert (bounds[:, 0] <= exact + tolerance).all() and (
            exact <= bounds[:, 1] + tolerance
        ).all()


def test_large_cohort_bounds_need_few_pointwise_distance_evaluations(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_fn = BallTrees._squared_distances
    vectors = rng.lognormal(0, 0.5, (6_000, 4))
    weights = np.ones(6_000)
    branching = Branching.over(vectors, weights, vectors[:3], 192)
    trees = BallTrees.of(
        branching, *map(np.array, zip(*branching.measure(vectors, weights)))
    )

    def spy_squared_distances(self, nodes, query_points):
        pair_counts.append(len(nodes) * len(query_points))
        return original_fn(self, nodes, query_points)

    monkeypatch.setattr(BallTrees, "_squared_distances", spy_squared_distances)
    low, high = separation._sum_silhouette_bounds(
        trees, vectors, weights, gap=0.016
    ) / len(vectors)

    [exact] = brute_force.silhouettes_in_blocks(
        vectors, brute_force.pairwise_distances(vectors, vectors[:3]).argmin(axis=1)
    )
    assert low - 1e-9 <= exact.mean() <= high + 1e-9 and high - low <= 0.016
    assert sum(pair_counts) < 5 * len(vectors)


@pytest.mark.parametrize("dimensions", [1, 2, 6])
@pytest.mark.parametrize(
    "huddle_share", [separation.HUDDLE_SHARE, 20], ids=["usual", "far too wide"]
)
def test_near_duplicates_are_grouped_and_bounds_contain_exact_mean(
    monkeypatch, dimensions, huddle_share
):
    monkeypatch.setattr(separation, "HUDDLE_SHARE", huddle_share)
    for rng in map(np.random.default_rng, range(5)):
        base_points = rng.normal(size=(12, dimensions))
        base_points[-1] = base_points[:2].mean(axis=0)
        near_duplicates = base_points.repeat(80, axis=0) + rng.normal(
            0, 1e-7, (960, dimensions)
        )
        vectors = np.vstack([near_duplicates, rng.normal(size=(240, dimensions))])
        centres = base_points[: rng.integers(2, 5)]
        weights = np.ones(len(vectors))
        labels = brute_force.pairwise_distances(vectors, centres).argmin(axis=1)
        branching = Branching.over(vectors, weights, centres, 400)
        trees = BallTrees.of(
            branching, *map(np.array, zip(*branching.measure(vectors, weights)))
        )

        _, sizes, _ = trees.huddles(vectors, weights, huddle_share * 0.016)
        low, high = separation._sum_silhouette_bounds(
            trees, vectors, weights, gap=0.016
        ) / len(vectors)

        assert sizes.sum() == len(vectors) and len(sizes) < 280
        assert (
            low - 1e-9 <= brute_force.silhouettes(vectors, labels).mean() <= high + 1e-9
        )
        assert high - low <= 0.016 or huddle_share > 1


def test_many_near_duplicates_do_not_bias_silhouette_scores(spark):
    rng = np.random.default_rng(0)
    near_duplicates = 10 + rng.uniform(0, 1e-9, (10_000, 6))
    raw = np.vstack(
        [near_duplicates, rng.normal(10, 3, (20_000, 6)), rng.normal(16, 1, (500, 6))]
    )
    groups = np.repeat([0, 1], [30_000, 500])
    vectors = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    feature_table = make_feature_table(spark, raw, groups.tolist())
    analysis = ClusterAnalysis(feature_table)
    kmeans_labels = collect_column(analysis.assigned(Method("kmeans", 4)), "cluster")

    kmeans_scores, group_scores = brute_force.silhouettes_in_blocks(
        vectors, kmeans_labels, groups
    )

    assert analysis.kmeans_silhouette(4) == approx(kmeans_scores.mean(), abs=0.005)
    expected = [
        (
            group,
            sum(groups == group),
            group_scores[groups == group].mean(),
            group_scores.mean(),
        )
        for group in (0, 1)
    ]
    assert collect_sorted_rows(
        silhouette.estimate_cluster_silhouettes(feature_table.points)
    ) == [approx(row, abs=0.01) for row in expected]


def test_agreement_metrics_match_brute_force_with_noise_as_singletons(spark):
    rng = np.random.default_rng(8)
    a = rng.integers(0, 3, 60)
    b = np.where(rng.random(60) < 0.7, a, rng.integers(-1, 2, 60))
    labels_df = create_small_dataframe(
        spark,
        zip(a.tolist(), b.tolist(), (5 - a).tolist()),
        "a int, b int, renamed int",
    )
    metrics = {
        (row.method_a, row.method_b): row
        for row in compute_agreement_metrics(labels_df, labels_df.columns).collect()
    }
    assert metrics["a", "renamed"][-3:] == approx((1, 1, 1))

    b = np.where(b < 0, -1 - np.arange(60), b)
    same_in_a, same_in_b = np.array(
        [(a[i] == a[j], b[i] == b[j]) for i, j in combinations(range(60), 2)]
    ).T
    expected_index = same_in_a.sum() * same_in_b.mean()
    adjusted_rand = ((same_in_a & same_in_b).sum() - expected_index) / (
        (same_in_a.sum() + same_in_b.sum()) / 2 - expected_index
    )
    distributions = [
        np.unique(labels, return_counts=True)[1] / 60 for labels in (a, b, 1000 * a + b)
    ]
    h_a, h_b, h_joint = (-(p * np.log(p)).sum() for p in distributions)
    counts = 60, same_in_a.sum(), same_in_b.sum(), (same_in_a & same_in_b).sum()
    assert metrics["a", "b"][2:] == approx(
        (
            *counts,
            (same_in_a == same_in_b).mean(),
            adjusted_rand,
            2 - 2 * h_joint / (h_a + h_b),
        )
    )


@pytest.mark.parametrize("seed", range(20))
def test_linear_assignment_maximizes_total_overlap(seed):
    overlap = np.random.default_rng(seed).integers(0, 9, (5, 5))
    max_total = max(overlap[range(5), order].sum() for order in permutations(range(5)))
    assert sorted(solve_linear_assignment(overlap)) == list(range(5))
    assert overlap[range(5), solve_linear_assignment(overlap)].sum() == max_total


def test_transitions_align_cluster_labels_across_dates(spark):
    spring = day("2021-03-07")
    summer = day("2021-06-06")
    autumn = day("2021-09-05")
    clusterings = {
        spring: [
            ("a", 0),
            ("b", 0),
            ("c", 0),
            ("d", 1),
            ("e", 1),
            ("absent in summer", 1),
        ],
        summer: [
            ("a", 1),
            ("a", 1),
            ("a", 0),
            ("b", 1),
            ("c", 0),
            ("d", 0),
            ("e", 0),
            (None, 0),
        ],
        autumn: [("a", 1), ("c", 0), ("absent in summer", 0), (None, 0)],
    }
    rows = [
        (date, *row) for date, clustering in clusterings.items() for row in clustering
    ]
    assert collect_sorted_rows(
        transitions(
            create_small_dataframe(
                spark, rows, "date date, location string, cluster int"
            ),
            2,
        )
    ) == [
        ("a", spring, summer, 0, 0, False),
        ("a", summer, autumn, 0, 0, False),
        ("b", spring, summer, 0, 0, False),
        ("c", spring, summer, 0, 1, True),
        ("c", summer, autumn, 1, 1, False),
        ("d", spring, summer, 1, 1, False),
        ("e", spring, summer, 1, 1, False),
    ]
