from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from placewise.operators import components
from placewise.operators.clustering import nearest as nearest_module
from placewise.operators.clustering import patches
from placewise.operators.clustering.closest_pair import come_within
from placewise.operators.clustering.density import fit_dbscan
from placewise.operators.clustering.nearest import find_nearest_neighbours
from placewise.plans import joins, ordering
from tests import brute_force
from tests.brute_force import collect_column
from tests.building import place_name, make_points_df
from tests.comparing import assert_same_rows

_rng = np.random.default_rng(11)
_spiral_angles = _rng.permutation(np.linspace(0, 4 * np.pi, 300))
SHAPES = [
    _rng.uniform(-5, 5, (400, 2)),
    np.column_stack(
        [
            _spiral_angles * np.cos(_spiral_angles),
            _spiral_angles * np.sin(_spiral_angles),
        ]
    ),
    _rng.permutation(np.array(list(product(np.arange(-3, 3, 0.5), repeat=2))))[:100],
    np.vstack(
        [
            np.zeros((200, 2)),
            _rng.normal(0, 1e-9, (200, 2)),
            [[0.5, 0], [9, 9], [9, 9], [1e12, -1e12]],
        ]
    ),
    np.array([[4.0, 4.0]]),
]


@pytest.mark.parametrize(
    "line, eps, min_samples, expected",
    [
        ([0, 0.25, 0.5, 1, 3, 3.25, 3.5, 8], 0.5, 3, [0, 0, 0, 0, 1, 1, 1, -1]),
        ([4, 3.75, 3.5, 3, 2, 1, 0.5, 0.25, 0], 1, 4, [0, 0, 0, 0, 0, 1, 1, 1, 1]),
    ],
    ids=[
        "a border at exactly eps",
        "a shared border joins the lower cluster and links nothing",
    ],
)
def test_border_point_assignment(spark, line, eps, min_samples, expected):
    points = make_points_df(spark, line)
    assert (
        collect_column(
            fit_dbscan(points, 1, eps, min_samples).assign(points), "cluster"
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "stretch, min_samples, as_if_large",
    [(1024, 1, False), (1024, 4, False), (12, 3, True)],
)
def test_overlapping_cohorts_each_match_brute_force(
    spark, monkeypatch, settings, stretch, min_samples, as_if_large
):
    monkeypatch.setattr(patches, "STRETCH", stretch)
    if as_if_large:
        monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", 100)
        monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 0)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
        settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    cohorts = np.repeat(np.arange(len(SHAPES)), list(map(len, SHAPES)))
    points = make_points_df(
        spark, np.vstack(SHAPES), cohorts.tolist()
    ).withColumnRenamed("cluster", "shape")
    assigned = fit_dbscan(points, 2, 0.5, min_samples, F.col("shape")).assign(points)
    labels = collect_column(assigned, "cluster")
    is_core = collect_column(assigned, "is_core")
    for cohort_id, shape in enumerate(SHAPES):
        actual = (
            labels[cohorts == cohort_id].tolist(),
            is_core[cohorts == cohort_id].tolist(),
        )
        assert actual == brute_force.dbscan(shape, 0.5, min_samples)


def test_handles_vectors_with_more_dimensions_than_grid(spark, monkeypatch):
    monkeypatch.setattr(patches, "STRETCH", 50)
    vectors = np.random.default_rng(2).normal(size=(500, 12))
    points = make_points_df(spark, vectors)
    labels = collect_column(fit_dbscan(points, 12, 2.2, 3).assign(points), "cluster")
    assert labels.tolist() == brute_force.dbscan(vectors, 2.2, 3)[0]
    assert set(labels) == {-1, 0, 1, 2}


def test_dense_region_is_contracted_into_few_patches(spark):
    vectors = np.random.default_rng(4).uniform(0, 2, (20_000, 3))
    sites = make_points_df(spark, vectors).selectExpr(
        "0 AS cohort",
        "0.5D AS eps",
        "3 AS min_samples",
        "xxhash64(location) AS site",
        "vector",
        "1L AS weight",
    )
    assert (
        patches.find_patches(sites, len(vectors), 3).select("patch").distinct().count()
        < 5
    )


def make_boundary_lines():
    """Return points on three dense parallel lines: the first two just over eps apart, the last two just under."""
    offsets = np.random.default_rng(0).uniform(-0.1, 0.1, (3, 350, 1)) * [1, -1]
    return (
        0.125 + offsets + np.array([0, 0.501, 1.0])[:, None, None] / np.sqrt(2)
    ).reshape(-1, 2)


@pytest.mark.parametrize("has_bridge", [False, True])
def test_adjacent_dense_regions_merge_only_if_a_pair_is_within_eps(
    spark, monkeypatch, has_bridge
):
    for name, value in {
        "STRETCH": 20,
        "CHUNK_SITES": 100,
        "PAIRS_PER_TASK": 10_000,
    }.items():
        monkeypatch.setattr(patches, name, value)
    results = []
    original_compare_faces = patches.compare_faces
    monkeypatch.setattr(
        patches,
        "compare_faces",
        lambda *args: results.append(original_compare_faces(*args)) or results[0],
    )
    vectors = make_boundary_lines()
    vectors[7] += has_bridge * 0.00101 / np.sqrt(2)
    points = make_points_df(spark, vectors)

    labels = collect_column(fit_dbscan(points, 2).assign(points), "cluster")

    assert (
        labels.tolist() == brute_force.dbscan(vectors, 0.5, 3)[0]
        and len(set(labels)) == 2 - has_bridge
    )
    assert sum(row.tests for row in results[0].collect()) < 350**2 / 4


@pytest.mark.parametrize("seed", range(20))
def test_come_within_is_exact_at_closest_pair_distance(seed):
    rng = np.random.default_rng(seed)
    a, b = (
        rng.normal(shift, 1, (rng.integers(1, 600), 1 + seed % 6)).round(seed % 4)
        for shift in (0, seed % 5)
    )
    min_distance = brute_force.pairwise_distances(a, b).min()
    assert (
        come_within(a, b, min_distance)[0]
        and not come_within(a, b, np.nextafter(min_distance, -1))[0]
    )


def test_comparisons_between_concentric_shells_grow_subquadratically():
    def count_comparisons(num_points):
        inner, outer = np.random.default_rng(0).normal(size=(2, num_points, 3))
        shells = (
            r * side / np.linalg.norm(side, axis=1, keepdims=True)
            for r, side in ((1, inner), (1.501, outer))
        )
        is_linked, num_comparisons = come_within(*shells, 0.5)
        assert not is_linked
        return num_comparisons

    assert (
        count_comparisons(16_000) < 8**1.5 * count_comparisons(2_000) < 16_000**2 / 20
    )


def test_pairs_per_task_are_bounded_for_dense_sites_not_known_to_be_core(
    spark, monkeypatch
):
    monkeypatch.setattr(patches, "STRETCH", 2)
    monkeypatch.setattr(patches, "TILE_SIDE", 20)
    monkeypatch.setattr(patches, "PAIRS_PER_TASK", 10_000)
    partition_sizes = []
    original_pairs_in_tiles = patches.pairs_in_tiles

    def spy_pairs_in_tiles(*args):
        pairs = original_pairs_in_tiles(*args)
        partition_sizes.extend(
            count
            for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs

    monkeypatch.setattr(patches, "pairs_in_tiles", spy_pairs_in_tiles)
    vectors = make_boundary_lines()[::2]
    points = make_points_df(spark, vectors)

    labels = collect_column(fit_dbscan(points, 2).assign(points), "cluster")

    assert labels.tolist() == brute_force.dbscan(vectors, 0.5, 3)[0] and set(
        labels
    ) == {0, 1}
    assert sum(partition_sizes) > 100_000 and max(partition_sizes) < 2 * 10_000


def test_nearest_neighbours_match_brute_force_at_any_distance(spark):
    rng = np.random.default_rng(6)
    targets = np.vstack(
        [rng.normal(size=(300, 3)) ** 3, [[60, 0, 1], [60, 0, -1], [60, 0, 1]]]
    )
    probes = np.vstack([rng.normal(0, 8, (60, 3)), [[60, 0, 0], [-1e6, 3, 3]]])
    targets_df = make_points_df(spark, targets).withColumnRenamed("location", "name")
    nearest = find_nearest_neighbours(
        make_points_df(spark, probes), targets_df, 3, finest=0.5
    )
    distances = brute_force.pairwise_distances(probes, targets)
    assert_same_rows(
        nearest,
        zip(
            probes.tolist(),
            distances.min(axis=1),
            map(place_name, distances.argmin(axis=1)),
        ),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_nearest_neighbour_search_bounds_probes_per_task(
    spark, monkeypatch, broadcast_bytes
):
    rng, lookup_calls = np.random.default_rng(2), []
    targets = rng.uniform(0, 6, (200, 2))
    probes = rng.normal(0, 8, (4_000, 2))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        nearest_module,
        "lookup",
        lambda *args: lookup_calls.append(args) or joins.lookup(*args),
    )
    targets_df = make_points_df(spark, targets).withColumnRenamed("location", "name")

    nearest = find_nearest_neighbours(
        make_points_df(spark, probes), targets_df, 2, finest=0.5
    )

    [searches] = [
        dimension for facts, dimension, _ in lookup_calls if "target" in facts.columns
    ]
    probe_counts = (
        searches.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("vector"))
        .collect()
    )
    assert (
        sum(count for _, count in probe_counts) == len(probes)
        and max(count for _, count in probe_counts) < 256
    )
    distances = brute_force.pairwise_distances(probes, targets)
    assert_same_rows(
        nearest,
        zip(
            probes.tolist(),
            distances.min(axis=1),
            map(place_name, distances.argmin(axis=1)),
        ),
    )
