"""Mean silhouette scores of k-means fits, with a guaranteed error bound and cost linear in the number of points.

Each point is scored against its fit's ball trees (see `balls`), which give lower and upper bounds on its mean distance
to each cluster, and therefore on its silhouette. Nearby points traverse the trees in batches, expanding only the nodes
that keep their bounds loose. A small pilot sample goes first, so the rest of the batch can skip the upper levels. If
the bounds on the mean are still too wide at the leaves, the trees are rebuilt with four times as many splits. Large
cohorts start with more splits: their outliers inflate the node radii, and a second pass would cost far more than the
larger trees do.

By the triangle inequality, moving a point changes its mean distance by at most the distance moved. A tight group of
points is therefore scored through one representative, whose bounds are widened by the group's radius, and costs the
same as a single point.

The driver holds, and sends to tasks, at most `TREE_BYTES` of trees at a time, plus the smaller sample used to build
them. A node's moments grow with the fourth power of the number of features, so high-dimensional data starts with fewer
splits. A fit that does not reach the tolerance within that memory limit falls back to an exact, tiled computation.
Cohorts too small to benefit from trees are also scored exactly.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa

from placewise.operators.clustering.balls import (
    BallTrees,
    Branching,
    merge_node_stats,
    max_splits_for_size,
    estimate_tree_bytes,
)
from placewise.operators.clustering.cloud import ANCHORS, Cloud, split_batches_by_cohort
from placewise.operators.clustering.kmeans import SEED, Centres
from placewise.operators.clustering.silhouette import compute_exact_mean_silhouette
from placewise.plans.arrays import (
    centre_distances,
    from_matrix,
    squared_distances,
    to_matrix,
)

TOLERANCE = 0.01
TREE_BYTES = 64 * 2**20
FEW_POINTS = 4_096
FIRST_SPLITS = 192
POINTS_PER_SPLIT = 256
SAMPLE_PER_SPLIT = 32
NEIGHBOUR_BATCH_SIZE = 2_048
PILOT_SAMPLE_SIZE = 24

# A group's radius widens both bounds of two mean distances, so it uses about four times this fraction of the allowed gap.
HUDDLE_SHARE = 1 / 16


def estimate_mean_silhouettes(
    cloud: Cloud,
    fits: Mapping[tuple, np.ndarray],
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> dict[tuple, float]:
    """Estimate each fit's mean silhouette to within `tolerance`, assigning points to their nearest centre.

    `fits` maps keys whose first element is the cohort to cluster centres. A fit scores -1 if all of its
    points fall in one cluster.
    """
    return {
        key: float(bounds.mean())
        for key, bounds in compute_silhouette_bounds(
            cloud, fits, seed, tolerance
        ).items()
    }


def compute_silhouette_bounds(
    cloud: Cloud,
    fits: Mapping[tuple, np.ndarray],
    seed: int = SEED,
    tolerance: float = TOLERANCE,
) -> dict[tuple, np.ndarray]:
    """Return lower and upper bounds on each fit's mean silhouette, at most `2 * tolerance` apart."""
    bounds = {}
    for batch in cloud.batches():
        bounds |= _refine_bounds(
            batch,
            {key: fit for key, fit in fits.items() if key[0] in batch.cohorts},
            seed,
            tolerance,
        )
    return {key: bounds[key] for key in fits}


def _refine_bounds(
    cloud: Cloud, fits: Mapping[tuple, np.ndarray], seed: int, tolerance: float
) -> dict[tuple, np.ndarray]:
    small_cohorts = [
        cohort for cohort, *_ in fits if cloud.cohorts[cohort] <= FEW_POINTS
    ]
    bounds, splits = (
        _compute_exact_means(cloud.only(small_cohorts), fits) if small_cohorts else {}
    ), 0
    while pending := sorted(
        (key for key in fits if key not in bounds), key=lambda key: key[0]
    ):
        max_clusters = max(len(fits[key]) for key in pending)
        max_points = max(cloud.cohorts[key[0]] for key in pending)
        if not (
            splits := _next_split_count(
                splits, max_clusters, cloud.dimensions, max_points
            )
        ):
            return bounds | {
                key: _in_tiles(cloud.only(key[:1]), fits[key]) for key in pending
            }
        batch_size = TREE_BYTES // estimate_tree_bytes(
            max_clusters, splits, cloud.dimensions
        )
        for start in range(0, len(pending), batch_size):
            batch_fits = {key: fits[key] for key in pending[start : start + batch_size]}
            batch_bounds = _compute_tree_bounds(
                cloud, batch_fits, splits, seed, tolerance
            )
            bounds |= {
                key: interval
                for key, interval in batch_bounds.items()
                if np.ptp(interval) <= 2 * tolerance
            }
    return bounds


def _next_split_count(
    previous_splits: int, clusters: int, dimensions: int, points: int = 0
) -> int:
    """Return the split count to try after `previous_splits` (initially 0), or 0 if no larger trees fit in `TREE_BYTES`."""
    target_splits = min(max(points // POINTS_PER_SPLIT, FIRST_SPLITS), 4 * FIRST_SPLITS)
    initial_splits = min(
        target_splits,
        max(max_splits_for_size(TREE_BYTES // 4, clusters, dimensions), 1),
    )
    splits = min(
        4 * previous_splits or initial_splits,
        max_splits_for_size(TREE_BYTES, clusters, dimensions),
    )
    return splits if splits > previous_splits else 0


def _compute_tree_bounds(
    cloud: Cloud,
    fits: Mapping[tuple, np.ndarray],
    splits: int,
    seed: int,
    tolerance: float,
) -> dict[tuple, np.ndarray]:
    # Anchors cover the outliers that a uniform sample misses, which would otherwise inflate the node radii.
    anchors, cloud = cloud.anchors(ANCHORS, seed), cloud.only(
        cohort for cohort, *_ in fits
    )
    samples = {
        cohort: (anchors[cohort], np.ones(len(anchors[cohort])))
        for cohort in cloud.cohorts
    }
    sample_size = SAMPLE_PER_SPLIT * splits
    for cohort, (vectors, weights) in cloud.sample(sample_size, seed).items():
        sample_weights = np.maximum(weights, cloud.cohorts[cohort] / sample_size)
        samples[cohort] = [
            np.concatenate(parts)
            for parts in zip(samples[cohort], (vectors, sample_weights))
        ]
    trees = _populate_ball_trees(
        cloud,
        {
            key: Branching.over(*samples[key[0]], centres, splits)
            for key, centres in fits.items()
        },
    )
    # Target less than the allowed gap to leave headroom for neighbourhoods that cannot meet it.
    totals = cloud.total(partial(_sum_silhouette_bounds, gap=1.6 * tolerance), trees)
    return {key: total / cloud.cohorts[key[0]] for key, total in totals.items()}


def _populate_ball_trees(
    cloud: Cloud, branchings: Mapping[tuple, Branching]
) -> dict[tuple, BallTrees]:
    """Aggregate every site into the statistics of the nodes on its tree path, in a single pass for all fits."""
    keys = list(branchings)
    schema = "fit bigint, node bigint, figures array<double>"

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _aggregate_by_node(
            (fit_id, node, stats)
            for cohort, sites in split_batches_by_cohort(batches)
            for fit_id, key in enumerate(keys)
            if key[0] == cohort
            for node, stats in branchings[key].measure(
                to_matrix(sites["vector"]), sites["weight"].to_numpy()
            )
        )

    def merge_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_columns = (
            (b["fit"].to_pylist(), b["node"].to_pylist(), to_matrix(b["figures"]))
            for b in batches
            if len(b)
        )
        return _aggregate_by_node(
            row for columns in batch_columns for row in zip(*columns)
        )

    node_stats = (
        cloud.sites.mapInArrow(compute_partial_stats, schema)
        .repartition("fit", "node")
        .mapInArrow(merge_partial_stats, schema)
        .toArrow()
    )
    stats_per_fit = (
        node_stats.filter(node_stats["fit"].to_numpy() == fit_id)
        for fit_id in range(len(keys))
    )
    return {
        key: BallTrees.of(
            branchings[key], rows["node"].to_numpy(), to_matrix(rows["figures"])
        )
        for key, rows in zip(keys, stats_per_fit)
    }


def _aggregate_by_node(
    rows: Iterator[tuple[int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for fit_id, node, stats in rows:
        totals[fit_id, node] = (
            merge_node_stats(totals[fit_id, node], stats)
            if (fit_id, node) in totals
            else stats
        )
    if totals:
        yield pa.record_batch(
            [*zip(*totals), from_matrix(np.array(list(totals.values())))],
            ["fit", "node", "figures"],
        )


def _sum_silhouette_bounds(
    trees: BallTrees, vectors: np.ndarray, weights: np.ndarray, gap: float
) -> np.ndarray:
    """Return the weighted sums of the lower and upper bounds on the points' silhouettes."""
    queries, weights, radii = trees.huddles(vectors, weights, HUDDLE_SHARE * gap)
    return sum(
        _compute_query_bounds(
            trees, cluster, queries[rows], weights[rows], radii[rows], gap
        )
        @ weights[rows]
        for cluster, rows in trees.branching.neighbourhoods(
            queries, NEIGHBOUR_BATCH_SIZE
        )
    )


def _compute_query_bounds(
    trees: BallTrees,
    own: int,
    queries: np.ndarray,
    weights: np.ndarray,
    radii: np.ndarray,
    gap: float,
) -> np.ndarray:
    """Return lower and upper silhouette bounds for query points in cluster `own`.

    The bounds are at most `gap` apart on average, provided the trees have enough splits.
    """
    nodes = trees.roots()
    if len(nodes) < 2 or trees.sizes[own] < 2:
        return np.full((2, len(queries)), -1.0 if len(nodes) < 2 else 0.0)
    if (stride := len(queries) // PILOT_SAMPLE_SIZE) > 2:
        nodes, _ = _expand_nodes(
            trees,
            nodes,
            own,
            queries[::stride],
            weights[::stride],
            radii[::stride],
            gap,
        )
    return _expand_nodes(trees, nodes, own, queries, weights, radii, gap)[1]


def _expand_nodes(
    trees: BallTrees,
    nodes: np.ndarray,
    own: int,
    queries: np.ndarray,
    weights: np.ndarray,
    radii: np.ndarray,
    gap: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `nodes` until the bounds meet `gap` or can barely be tightened, and return the final nodes and bounds.

    `nodes` must cover every point exactly once.
    """
    roots = trees.roots()
    is_own, distance_sums = roots == own, trees.distance_sums(nodes, queries)
    sizes_excluding_self = trees.sizes[roots] - is_own
    radius_margins = np.multiply.outer(
        trees.sizes[roots] / sizes_excluding_self, [-radii, radii]
    )
    while True:
        node_clusters = roots.searchsorted(trees.branching.clusters[nodes])
        mean_distances = np.array(
            [
                distance_sums[node_clusters == cluster].sum(axis=0) / count
                for cluster, count in enumerate(sizes_excluding_self)
            ]
        )
        mean_distances = np.maximum(mean_distances + radius_margins, 0)
        a = mean_distances[is_own][0]
        b = mean_distances[~is_own].min(axis=0)
        bounds = _silhouette_from_distances(a[::-1], b)
        if (bounds[1] - bounds[0]) @ weights <= gap * weights.sum():
            return nodes, bounds

        affects_score = is_own[:, None] | (mean_distances[:, 0] <= b[1])
        sensitivity = (
            affects_score
            * weights
            / np.maximum(a[1], b[1])
            / sizes_excluding_self[:, None]
        )
        node_error = np.einsum(
            "np,np->n",
            distance_sums[:, 1] - distance_sums[:, 0],
            sensitivity[node_clusters],
        )
        reducible_error = node_error * (trees.branching.children[nodes] > 0)
        if reducible_error.sum() <= max(node_error.sum(), 0) / 10:
            return nodes, bounds
        should_expand = (
            reducible_error >= reducible_error[reducible_error > 0].mean() / 2
        )
        children = trees.opened(nodes[should_expand])
        nodes = np.concatenate([nodes[~should_expand], children])
        distance_sums = np.concatenate(
            [distance_sums[~should_expand], trees.distance_sums(children, queries)]
        )


def _silhouette_from_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.divide(b - a, np.maximum(a, b), out=np.zeros_like(b), where=a + b > 0)


def _compute_exact_means(
    cloud: Cloud, fits: Mapping[tuple, np.ndarray]
) -> dict[tuple, np.ndarray]:
    """Compute exact mean silhouettes in one pass, reusing each cohort's pairwise distances across all of its fits."""
    keys_by_cohort = {
        cohort: [key for key in fits if key[0] == cohort] for cohort in cloud.cohorts
    }
    cohort_data = {
        (cohort,): (*sites, [fits[key] for key in keys_by_cohort[cohort]])
        for cohort, sites in cloud.sample(FEW_POINTS).items()
    }
    return {
        key: np.full(2, total / cloud.cohorts[cohort])
        for (cohort,), totals in cloud.total(
            _sum_exact_silhouettes, cohort_data
        ).items()
        for key, total in zip(keys_by_cohort[cohort], totals)
    }


def _sum_exact_silhouettes(
    cohort: tuple, vectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sites, site_weights, fits = cohort
    labels_per_fit = [
        centre_distances(sites, centres).argmin(axis=0) for centres in fits
    ]
    membership = np.hstack(
        [
            (labels[:, None] == np.unique(labels)) * site_weights[:, None]
            for labels in labels_per_fit
        ]
    )
    distance_sums = np.vstack(
        [
            np.sqrt(sq_distances) @ membership
            for _, sq_distances in squared_distances(vectors, sites)
        ]
    )
    totals = []
    end_offsets = np.cumsum([len(np.unique(labels)) for labels in labels_per_fit])
    per_fit = zip(
        fits,
        labels_per_fit,
        np.hsplit(distance_sums, end_offsets),
        np.split(membership.sum(axis=0), end_offsets),
    )
    for centres, labels, cluster_distance_sums, sizes in per_fit:
        is_own = centre_distances(vectors, centres).argmin(axis=0)[
            :, None
        ] == np.unique(labels)
        mean_distances = cluster_distance_sums / np.maximum(sizes - is_own, 1)
        scores = np.full(len(vectors), -1.0)
        if len(sizes) > 1:
            scores = _silhouette_from_distances(
                mean_distances[is_own],
                np.where(is_own, np.inf, mean_distances).min(axis=1),
            ) * (is_own @ sizes > 1)
        totals.append(scores @ weights)
    return np.array(totals)


def _in_tiles(cloud: Cloud, centres: np.ndarray) -> np.ndarray:
    mean = compute_exact_mean_silhouette(
        Centres(range(len(centres)), centres).assign(cloud.sites)
    )
    return np.full(2, -1.0 if mean is None else mean)
