"""Silhouette scores using Euclidean distance. MLlib's evaluator uses squared distance, which gives different scores.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its cluster and b is
the minimum mean distance to another cluster. A point in a singleton cluster scores 0.

A point's mean distance to a cluster is bounded below by its distance to the centroid and above by its root mean
squared distance, which follows from the cluster's variance. One comparison per cluster therefore leaves a few
*candidate clusters* that can determine b, and distances are computed only to those and to the point's own cluster.
Pairwise distances are never materialized as rows: the work is split into tiles of bounded size, each pairing
*probes* (query points) with *targets*, and a tile returns only one sum per point and cluster.

With many clusters, each cluster's bounding ball is tested first, and its points are compared only with the
centroids that pass. The mean silhouettes used to select k do not need tiling; see `separation`.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import (
    bounding_box,
    point_fingerprint,
    squared_distance,
    deterministic_uniform,
)
from placewise.plans.arrays import squared_distances, to_matrix
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import lookup
from placewise.plans.ordering import add_group_row_number
from placewise.plans.parallel import get_core_count, task_count

# Silhouettes have a standard deviation of about 0.25, so this gives a standard error near 0.003.
SAMPLES_PER_CLUSTER = 8_000

TILE_PROBES = 8_192
TILE_SITES = 16_384
MAX_SUMS_PER_TILE = 1_000_000
# Every probe-centroid pair may be returned, so these tiles are square with `MAX_SUMS_PER_TILE` pairs.
TILE_CENTROIDS = 1_000

# Up to this many pairs, brute force is faster than running the jobs that find candidate clusters.
UNPRUNED_PAIRS = 500_000_000
# Up to this many clusters, comparing a probe with every centroid is faster than shuffling it to a pruned subset.
FEW_CLUSTERS = 500

# The number of probes and the number of targets per tile.
TileShape = tuple[int, int]

_DISTANCE_SUMS_SCHEMA = (
    "site bigint, cluster int, other int, total double, members double"
)
_CANDIDATES_SCHEMA = "site bigint, vector array<double>, cluster int, lot int, floor double, ceiling double"


def compute_silhouette_profile(assignments: DataFrame) -> DataFrame:
    """Return each `location` with its exact `silhouette`, its `sort_position` in its `cluster` and the `overall_mean`.

    Cost scales with the number of points times the cluster size. The result is empty with fewer than two clusters.
    """
    sites = _aggregate_distinct_points(assignments)
    scores = _compute_silhouettes(sites, sites.frame, sites.rows).join(
        sites.frame.select("site", "vector", "weight"), "site"
    )
    scores = measure(
        scores, mean=_weighted_mean_silhouette("weight"), points=F.sum("weight")
    )
    scored = lookup(assignments, scores, ["vector", "cluster"]).select(
        "location", "cluster", "silhouette"
    )
    ranked = add_group_row_number(
        scored,
        "sort_position",
        "cluster",
        ["silhouette", "location"],
        scores.figures.points or 0,
    )
    return ranked.withColumn("overall_mean", F.lit(scores.figures.mean).cast("double"))


def estimate_cluster_silhouettes(
    assignments: DataFrame, probes_per_cluster: int = SAMPLES_PER_CLUSTER
) -> DataFrame:
    """Return `n_members` and the estimated `mean_silhouette` per `cluster`, with the `overall_mean` across all points.

    About `probes_per_cluster` points are sampled independently from each cluster and scored exactly; smaller
    clusters are scored in full. The result is empty with fewer than two clusters.
    """
    sites = _aggregate_distinct_points(assignments)
    cluster_sizes = measure(
        sites.frame.groupBy("cluster").agg(
            F.sum("weight").cast("bigint").alias("n_members")
        )
    )
    probes = _draw(
        lookup(sites.frame, cluster_sizes, ["cluster"]),
        probes_per_cluster / F.col("n_members"),
    )
    scores = _compute_silhouettes(
        sites, probes, probes_per_cluster * cluster_sizes.rows
    ).join(probes.drop("cluster"), "site")
    cluster_scores = scores.groupBy("cluster", "n_members").agg(
        _weighted_mean_silhouette("stands_for").alias("silhouette")
    )
    cluster_scores = measure(
        cluster_scores, mean=_weighted_mean_silhouette("n_members")
    )
    overall_mean = F.lit(cluster_scores.figures.mean).cast("double")
    return cluster_scores.frame.withColumnRenamed(
        "silhouette", "mean_silhouette"
    ).withColumn("overall_mean", overall_mean)


def compute_exact_mean_silhouette(sites: DataFrame) -> float | None:
    """Return the mean silhouette of distinct points with a `weight` and `cluster`, or None with fewer than two clusters."""
    sites = _numbered(sites)
    scores = _compute_silhouettes(sites, sites.frame, sites.rows).join(
        sites.frame.select("site", "weight"), "site"
    )
    return scores.agg(_weighted_mean_silhouette("weight")).first()[0]


def _weighted_mean_silhouette(weight_col: str) -> Column:
    return F.sum(F.col("silhouette") * F.col(weight_col)) / F.sum(weight_col)


def _aggregate_distinct_points(assignments: DataFrame) -> Measured:
    weight = F.count("*").cast("double").alias("weight")
    fingerprint = F.min(point_fingerprint(assignments)).alias("identity")
    return _numbered(assignments.groupBy("vector", "cluster").agg(weight, fingerprint))


def _numbered(sites: DataFrame) -> Measured:
    cluster_count = F.approx_count_distinct("cluster", rsd=0.2)
    return measure(
        sites.withColumn("site", F.monotonically_increasing_id()),
        clusters=cluster_count,
    )


def _draw(sites: DataFrame, sample_rate: Column) -> DataFrame:
    """Sample sites at `sample_rate` per point, adding `stands_for`, the number of points each sample represents."""
    probability = F.least(sample_rate * F.col("weight"), F.lit(1.0))
    return sites.filter(
        deterministic_uniform(F.col("identity")) < probability
    ).withColumn("stands_for", F.col("weight") / probability)


def _compute_silhouettes(
    sites: Measured, probes: DataFrame, expected_probes: int
) -> DataFrame:
    """Return the `site`, `cluster` and `silhouette` of each probe, scored against all sites."""
    is_own_cluster = F.col("other") == F.col("cluster")
    a = F.col("a")
    b = F.col("b")
    total_distance = F.col("total")
    member_count = F.col("members")
    return (
        _distance_sums(sites, probes, min(expected_probes, sites.rows))
        .groupBy("site", "cluster", "other")
        .agg(F.sum(total_distance).alias("total"), F.sum(member_count).alias("members"))
        .groupBy("site", "cluster")
        .agg(
            F.max(
                F.when(is_own_cluster, F.try_divide(total_distance, member_count - 1))
            ).alias("a"),
            F.min(F.when(~is_own_cluster, total_distance / member_count)).alias("b"),
        )
        .filter(b.isNotNull())
        .withColumn(
            "silhouette", F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))
        )
        .drop("a", "b")
    )


def _distance_sums(
    sites: Measured, probes: DataFrame, expected_probes: int
) -> DataFrame:
    """Compute partial sums of each probe's distances to its own cluster and every `other` that may be the nearest."""
    probes = probes.select("site", "vector", "cluster")
    targets = sites.frame.select(*probes.columns, "weight")
    if expected_probes * sites.rows <= UNPRUNED_PAIRS:
        shape = (
            _max_queries_per_tile(min(sites.figures.clusters, TILE_SITES)),
            TILE_SITES,
        )
        return _cross_join_in_tiles(
            probes,
            expected_probes,
            targets,
            sites.rows,
            shape,
            _sum_tile_distances,
            _DISTANCE_SUMS_SCHEMA,
        )

    candidates = checkpoint(_explode_candidate_clusters(sites, probes, expected_probes))
    return _lot_by_lot(
        candidates,
        _with_cluster_block_key(targets),
        (TILE_PROBES, TILE_SITES),
        _sum_tile_distances,
        _DISTANCE_SUMS_SCHEMA,
    )


def _explode_candidate_clusters(
    sites: Measured, probes: DataFrame, expected_probes: int
) -> DataFrame:
    """Return one row per probe for its own cluster and for each candidate cluster, identified by the block key `lot`."""
    dimensions = len(sites.frame.first().vector)
    means_sql = ", ".join(
        f"sum(weight * vector[{axis}]) / sum(weight)" for axis in range(dimensions)
    )
    squared_norm_sql = " + ".join(
        f"pow(vector[{axis}], 2)" for axis in range(dimensions)
    )
    moments = F.expr(f"array({means_sql}) AS vector"), F.expr(
        f"sum(weight * ({squared_norm_sql})) / sum(weight) AS mean_square"
    )
    centroids = measure(
        sites.frame.groupBy("cluster").agg(F.min("site").alias("site"), *moments)
    )
    n_clusters = centroids.rows
    points = probes.withColumn("radius", F.lit(0.0))
    shape = _max_queries_per_tile(min(n_clusters, TILE_CENTROIDS)), TILE_CENTROIDS

    def prune(candidates: DataFrame) -> DataFrame:
        if n_clusters > TILE_CENTROIDS:
            candidates = candidates.withColumn(
                "ceiling", F.min("ceiling").over(Window.partitionBy("site"))
            )
        return candidates.filter("lot = cluster OR floor <= ceiling").drop(
            "floor", "ceiling"
        )

    if n_clusters <= FEW_CLUSTERS:
        return prune(
            _cross_join_in_tiles(
                points,
                expected_probes,
                centroids.frame,
                n_clusters,
                shape,
                _find_candidate_clusters,
                _CANDIDATES_SCHEMA,
            )
        )
    bounding_balls = _compute_bounding_balls(probes, dimensions)
    cluster_pairs = prune(
        _cross_join_in_tiles(
            bounding_balls,
            n_clusters,
            centroids.frame,
            n_clusters,
            shape,
            _find_candidate_clusters,
            _CANDIDATES_SCHEMA,
        )
    )
    candidate_centroids = checkpoint(
        lookup(
            cluster_pairs.selectExpr("cluster AS lot", "lot AS cluster"),
            centroids,
            ["cluster"],
        )
    )
    return prune(
        _lot_by_lot(
            _with_cluster_block_key(points),
            candidate_centroids,
            shape,
            _find_candidate_clusters,
            _CANDIDATES_SCHEMA,
        )
    )


def _compute_bounding_balls(probes: DataFrame, dimensions: int) -> DataFrame:
    """Return one synthetic probe per cluster, with a `radius` that encloses all of the cluster's probes."""
    boxes = probes.groupBy("cluster").agg(
        F.min("site").alias("site"), *bounding_box("vector", dimensions)
    )
    midpoint = F.zip_with("low", "high", lambda low, high: (low + high) / 2)
    radius = F.sqrt(squared_distance("low", "high", dimensions)) / 2
    return boxes.select(
        "site", midpoint.alias("vector"), "cluster", radius.alias("radius")
    )


def _with_cluster_block_key(sites: DataFrame) -> DataFrame:
    return sites.withColumn("lot", F.col("cluster"))


def _max_queries_per_tile(clusters: int) -> int:
    """Return the maximum number of probes for a tile that may emit one row per probe and cluster."""
    return min(TILE_PROBES, MAX_SUMS_PER_TILE // max(clusters, 1))


def _cross_join_in_tiles(
    probes: DataFrame,
    n_probes: int,
    targets: DataFrame,
    n_targets: int,
    shape: TileShape,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Compare every probe with every target by running `_in_tiles` with a constant block key."""
    spark = probes.sparkSession
    grid_cols = max(math.ceil(n_targets / shape[1]), 1)
    grid_rows = max(
        math.ceil(n_probes / shape[0]), math.ceil(get_core_count(spark) / grid_cols)
    )
    grid = {"lot": F.lit(0), "rows": F.lit(grid_rows), "columns": F.lit(grid_cols)}
    n_partitions = task_count(spark, 2 * grid_rows * grid_cols, 1)
    return _in_tiles(
        probes.withColumns(grid),
        targets.withColumns(grid),
        n_partitions,
        compare,
        schema,
    )


def _lot_by_lot(
    probes: DataFrame,
    targets: DataFrame,
    shape: TileShape,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Run `_in_tiles` per block (`lot`), sizing each block's tile grid from its probe and target counts."""
    counts = [
        df.groupBy("lot").agg(F.count("*").alias(name))
        for df, name in ((probes, "m"), (targets, "n"))
    ]
    grid_exprs = f"ceil(m / {shape[0]}) AS rows", f"ceil(n / {shape[1]}) AS columns"
    grids = measure(
        counts[0].join(counts[1], "lot").selectExpr("*", *grid_exprs),
        pairs=F.expr("sum(double(m) * n)"),
    )
    n_partitions = task_count(
        probes.sparkSession, grids.figures.pairs or 0, TILE_PROBES * TILE_SITES / 2
    )
    probes, targets = (
        lookup(df, grids, ["lot"]).drop("m", "n") for df in (probes, targets)
    )
    return _in_tiles(probes, targets, n_partitions, compare, schema)


def _in_tiles(
    probes: DataFrame,
    targets: DataFrame,
    n_partitions: int,
    compare: Callable,
    schema: str,
) -> DataFrame:
    """Hash each block's probes into grid `rows` and its targets into grid `columns`, then apply `compare` per tile."""

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str, tile_expr: str
    ) -> GroupedData:
        data_cols = df.drop("rows", "columns").columns
        index_exprs = (
            f"pmod(xxhash64(site), {hash_axis}) AS own",
            f"explode(sequence(0L, {replicate_axis} - 1)) AS crossed",
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        tiled = (
            df.selectExpr("*", *index_exprs)
            .selectExpr(tile_expr, *data_cols)
            .toDF("tile", *data_cols)
        )
        return tiled.repartition(n_partitions, "lot", "tile").groupBy("lot", "tile")

    grouped_probes = group_by_tile(probes, "rows", "columns", "own * columns + crossed")
    return grouped_probes.cogroup(
        group_by_tile(targets, "columns", "rows", "crossed * columns + own")
    ).applyInArrow(compare, schema)


def _find_candidate_clusters(probes: pa.Table, centroids: pa.Table) -> pa.Table:
    """Pair each probe with its own cluster and any whose `floor` is at most the other clusters' minimum `ceiling`.

    These are lower and upper bounds on the mean distance to a cluster from any point within the probe's `radius`.
    """
    if not probes.num_rows or not centroids.num_rows:
        return pa.table({})
    means = to_matrix(centroids["vector"])
    cluster_ids = centroids["cluster"].to_numpy()
    # The tolerances exceed any rounding error and can only add candidates.
    variances = centroids["mean_square"].to_numpy() * (1 + 1e-9) - np.square(means).sum(
        axis=1
    )
    probe_clusters = probes["cluster"].to_numpy()
    radii = probes["radius"].to_numpy()
    matches = []
    for row_slice, sq_distances in squared_distances(
        to_matrix(probes["vector"]), means
    ):
        is_own_cluster = probe_clusters[row_slice, None] == cluster_ids
        radius = radii[row_slice]
        upper_bounds = (
            np.sqrt(
                np.where(is_own_cluster, np.inf, sq_distances + variances).min(axis=1)
            )
            + radius
        ) * (1 + 1e-6)
        i, j = np.nonzero(
            is_own_cluster | (sq_distances <= np.square(upper_bounds + radius)[:, None])
        )
        matches.append(
            (
                row_slice.start + i,
                cluster_ids[j],
                np.sqrt(sq_distances[i, j]) - radius[i],
                upper_bounds[i],
            )
        )
    probe_indices, *candidate_arrays = map(np.concatenate, zip(*matches))
    matched_probes = probes.select(["site", "vector", "cluster"]).take(probe_indices)
    return pa.table(
        [*matched_probes.columns, *candidate_arrays],
        [*matched_probes.column_names, "lot", "floor", "ceiling"],
    )


def _sum_tile_distances(probes: pa.Table, sites: pa.Table) -> pa.Table:
    """Sum the weighted distances from each probe to the `members` of each cluster (`other`) in the tile."""
    if not probes.num_rows or not sites.num_rows:
        return pa.table({})
    sites = sites.sort_by("cluster")
    cluster_ids, offsets = np.unique(sites["cluster"].to_numpy(), return_index=True)
    weights = sites["weight"].to_numpy()
    totals = np.empty((len(probes), len(cluster_ids)))
    for row_slice, distances in squared_distances(
        to_matrix(probes["vector"]), to_matrix(sites["vector"])
    ):
        np.sqrt(distances, out=distances)
        distances *= weights
        totals[row_slice] = np.add.reduceat(distances, offsets, axis=1)
    return pa.table(
        {
            "site": np.repeat(probes["site"].to_numpy(), len(cluster_ids)),
            "cluster": np.repeat(probes["cluster"].to_numpy(), len(cluster_ids)),
            "other": np.tile(cluster_ids, len(probes)),
            "total": totals.ravel(),
            "members": np.tile(np.add.reduceat(weights, offsets), len(probes)),
        }
    )
