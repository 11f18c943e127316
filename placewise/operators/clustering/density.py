"""Exact DBSCAN (Ester, Kriegel, Sander and Xu, 1996).

A core point has at least `min_samples` points, itself included, within distance `eps` inclusive. Clusters
are the connected components of core points within `eps` of each other. A non-core point within `eps` of a core
point is a border point: it joins the lowest-numbered such cluster but does not connect clusters. The rest are noise.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.columns import UNASSIGNED_CLUSTER
from placewise.functions.vectors import typed_literal
from placewise.operators.clustering.nearest import find_nearest_neighbours
from placewise.operators.clustering.patches import (
    find_patches,
    find_patch_edges,
    estimate_point_bytes,
)
from placewise.operators.components import connected_components
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import Measured, checkpoint
from placewise.plans.joins import with_size_bound, lookup
from placewise.plans.ordering import add_row_number, add_group_row_number

EPS = 0.5
MIN_SAMPLES = 3

DENSITY_COUNTS = (
    "n_points",
    "n_core",
    "n_border",
    "n_noise",
    "n_clusters",
    "largest_core",
)
_PARAMS_SCHEMA = "cohort int, eps double, min_samples int"


@dataclass(frozen=True)
class DBSCANModel:
    """The result of `fit_dbscan`: `cluster` and `is_core` for each cohort and distinct vector."""

    labels: Measured
    cohort: Column

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Add `cluster` and `is_core` to the points that the model was fitted on."""
        labelled_df = lookup(
            points_df.withColumn("cohort", self.cohort),
            self.labels,
            ["cohort", "vector"],
        )
        return labelled_df.select(*points_df.columns, "cluster", "is_core")


def validate_dbscan_params(eps: float, min_samples: int) -> None:
    """Raise a `ValueError` unless `eps` is positive and finite and `min_samples` is at least 1."""
    if not 0 < eps < math.inf or min_samples < 1:
        raise ValueError(
            f"DBSCAN needs eps above 0 and min_samples of 1 or more, not {eps} and {min_samples}"
        )


def fit_dbscan(
    points_df: DataFrame,
    dimensions: int,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    cohort: Column | int = 0,
) -> DBSCANModel:
    """Fit DBSCAN separately for each integer `cohort`, numbering clusters from 0 by their smallest core `location`."""
    validate_dbscan_params(eps, min_samples)
    param_cols = {
        "cohort": F.lit(cohort),
        "eps": F.lit(float(eps)),
        "min_samples": F.lit(min_samples),
    }
    sites_df, count = _index_distinct_points(points_df.withColumns(param_cols))
    sites_df = checkpoint(_run_dbscan(sites_df, count, dimensions))
    representatives_df = sites_df.filter("site = founder").select("cohort", "founder")
    cluster_ids_df = add_group_row_number(
        representatives_df, "number", "cohort", ["founder"], count
    ).drop("cohort")
    labels_df = lookup(
        sites_df, with_size_bound(cluster_ids_df, count), ["founder"], "left"
    ).selectExpr(
        "cohort",
        "vector",
        f"coalesce(int(number), {UNASSIGNED_CLUSTER}) AS cluster",
        "is_core",
    )
    return DBSCANModel(
        Measured(
            checkpoint(labels_df), count, count * estimate_point_bytes(dimensions)
        ),
        param_cols["cohort"],
    )


def add_density_counts(
    assigned_df: DataFrame, groups_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Add the `DENSITY_COUNTS` columns to `groups_df`, using its first column as the join key to `assigned_df`."""
    join_key = groups_df.columns[0]
    is_noise = F.col("cluster") == UNASSIGNED_CLUSTER
    cluster_size = F.col("size")
    core_count = F.col("cores")
    counts_df = (
        assigned_df.groupBy(join_key, "cluster")
        .agg(
            F.sum(F.lit(weight)).alias("size"),
            F.sum(F.col("is_core").cast("int") * weight).alias("cores"),
        )
        .groupBy(join_key)
        .agg(
            F.sum(cluster_size).alias("n_points"),
            F.sum(core_count).alias("n_core"),
            F.sum(F.when(~is_noise, cluster_size - core_count)).alias("n_border"),
            F.sum(F.when(is_noise, cluster_size)).alias("n_noise"),
            F.count_if(~is_noise).alias("n_clusters"),
            F.max(core_count).alias("largest_core"),
        )
    )
    return groups_df.join(counts_df, join_key, "left").fillna(0, list(DENSITY_COUNTS))


def sweep_dbscan(
    points_df: DataFrame,
    dimensions: int,
    eps_values: Sequence[float],
    min_samples_values: Sequence[int],
) -> DataFrame:
    """Return the `DENSITY_COUNTS` for every combination of `eps` and `min_samples`, fitted in a single run."""
    grid = [
        (index, float(eps), min_samples)
        for index, (eps, min_samples) in enumerate(
            product(eps_values, min_samples_values)
        )
    ]
    for _, eps, min_samples in grid:
        validate_dbscan_params(eps, min_samples)
    params_df = create_small_dataframe(points_df.sparkSession, grid, _PARAMS_SCHEMA)
    params_array = typed_literal(
        [dict(zip(params_df.columns, row)) for row in grid],
        f"array<struct<{_PARAMS_SCHEMA}>>",
    )
    sites_df, count = _index_distinct_points(
        points_df.select("location", "vector", F.inline(params_array))
    )
    clustered_df = _run_dbscan(sites_df, count, dimensions).withColumn(
        "cluster", F.coalesce("founder", F.lit(UNASSIGNED_CLUSTER))
    )
    return add_density_counts(clustered_df, params_df, F.col("weight")).drop("cohort")


def describe_noise(
    assigned_df: DataFrame, features: Sequence[str], eps: float = EPS
) -> DataFrame:
    """Return each noise point with its nearest core point, at any distance, and its most extreme z-score."""
    noise_df = assigned_df.filter(F.col("cluster") == UNASSIGNED_CLUSTER).select(
        "location", "vector"
    )
    cores_df = assigned_df.filter("is_core").selectExpr("location AS name", "vector")
    nearest_df = find_nearest_neighbours(
        noise_df.select("vector").distinct(), cores_df, len(features), finest=eps
    )
    abs_z_scores = F.transform("vector", F.abs)
    extreme_idx = F.array_position(abs_z_scores, F.array_max(abs_z_scores)) - 1
    return noise_df.join(nearest_df, "vector", "left").select(
        "location",
        F.col("name").alias("nearest_core"),
        "distance",
        F.lit(list(features))[extreme_idx].alias("extreme_feature"),
        F.col("vector")[extreme_idx].alias("extreme_z"),
    )


def _index_distinct_points(points_df: DataFrame) -> tuple[DataFrame, int]:
    """Deduplicate points into sites with a `site` ID, and return the sites and their count.

    IDs are assigned in location order, so the smallest ID identifies the lowest-numbered cluster.
    """
    sites_df = points_df.groupBy("cohort", "eps", "min_samples", "vector").agg(
        F.count("*").alias("weight"),
        F.min("location").isNull().alias("unnamed"),
        F.min("location").alias("name"),
    )
    sites_df, count = add_row_number(
        sites_df, "site", ["cohort", "unnamed", "name", "vector"]
    )
    return sites_df.drop("unnamed", "name"), count


def _run_dbscan(sites_df: DataFrame, count: int, dimensions: int) -> DataFrame:
    """Label each site with `is_core` and `founder`, the smallest core `site` ID in its cluster (null for noise)."""
    patches_df = find_patches(sites_df, count, dimensions)
    is_core = F.sum("neighbours").over(Window.partitionBy("src")) >= F.col("needed")
    edges_df = checkpoint(
        find_patch_edges(patches_df, count, dimensions).withColumn(
            "src_is_core", is_core
        )
    )

    # An edge to a site not already known to be core is listed in both directions, and connects them if both are core.
    grouped_edges = edges_df.filter("src_is_core").groupBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    )
    undirected_df = grouped_edges.agg(F.expr("any(dst_is_sure) OR count(*) = 2")).toDF(
        "src", "dst", "joins_cores"
    )
    components = connected_components(undirected_df.filter("joins_cores")).renamed(
        node="core"
    )

    # Each core propagates its cluster label to itself and its neighbours; the smallest label is kept.
    candidates_df = edges_df.selectExpr("""stack(3, src, IF(src_is_core, src, NULL),
                    dst, IF(src_is_core, src, NULL),
                    src, IF(dst_is_sure, dst, NULL)) AS (patch, core)""").filter(
        "core IS NOT NULL"
    )
    patch_labels_df = (
        lookup(candidates_df, components, ["core"], "left")
        .groupBy("patch")
        .agg(
            F.expr("any(patch = core) AS found_core"),
            F.expr("min(coalesce(component, core)) AS claim"),
        )
    )
    return lookup(
        patches_df, with_size_bound(patch_labels_df, count), ["patch"], "left"
    ).selectExpr(
        "cohort",
        "site",
        "vector",
        "weight",
        "surely_core OR found_core IS TRUE AS is_core",
        "coalesce(claim, IF(surely_core, patch, NULL)) AS founder",
    )
