"""Cluster profiling. Operators take cluster assignments: a feature table with an added `cluster` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.labels import EPIDEMIC_RULES, LabelRule, cluster_label
from placewise.functions.vectors import typed_literal
from placewise.operators.features import Scaling, z_score_column_names

# A cluster is high or low on a feature when the ratio of its mean to the overall mean crosses these thresholds.
HIGH_RATIO = 1.3
LOW_RATIO = 0.7

TOP_FEATURES = 3
SAMPLE_MEMBERS = 5

# Case, death, income and development features whose means are reported in every profile.
KEY_FEATURES = (
    "total_cases_per_million",
    "total_deaths_per_million",
    "gdp_per_capita",
    "human_development_index",
)


def compute_centroids(assignments: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per cluster and `feature`, with `n_members` and the mean z-score, `mean_z`."""
    mean_aggs = (
        F.avg(z_col).alias(name)
        for name, z_col in zip(features, z_score_column_names(features))
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_members"), *mean_aggs
    )
    unpivoted = cluster_stats.unpivot(
        ["cluster", "n_members"], list(features), "feature", "mean_z"
    )
    return unpivoted.select("cluster", "feature", "n_members", "mean_z")


def compute_feature_contrasts(assignments: DataFrame, scaling: Scaling) -> DataFrame:
    """Compare each cluster's feature means with the overall means, and rank its high and low features separately."""
    direction = F.col("direction")
    feature = F.col("feature")
    ranked_features = F.when(direction == "high", F.col("high")).when(
        direction == "low", F.col("low")
    )
    rank = F.array_position(ranked_features, feature).cast("int")
    return (
        _compare_to_overall_mean(assignments, scaling)
        .select("cluster", "high", "low", F.inline("contrasts"))
        .withColumns(
            {
                "strength_rank": rank,
                "is_top": F.coalesce(rank <= TOP_FEATURES, F.lit(False)),
            }
        )
        .drop("high", "low")
    )


def labels(
    assignments: DataFrame,
    scaling: Scaling,
    rules: Sequence[LabelRule] = EPIDEMIC_RULES,
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `n_members` and a human-readable `label` for each cluster."""
    label = cluster_label(
        F.col("high"), F.col("low"), F.col("n_members"), rules, display_names
    )
    return _compare_to_overall_mean(assignments, scaling).select(
        "cluster", "n_members", label.alias("label")
    )


def sample_members(
    assignments: DataFrame, count: int = SAMPLE_MEMBERS, order: str = "location"
) -> DataFrame:
    """Return the first `count` locations of each cluster sorted by `order`, with a 1-based `member_rank`.

    Spark keeps only `count` rows per cluster in each input partition, so a large cluster is never
    shuffled in full to a single task.
    """
    window = Window.partitionBy("cluster").orderBy(
        F.asc_nulls_last(order), F.asc_nulls_last("location")
    )
    ranked = assignments.select(
        "cluster", F.row_number().over(window).alias("member_rank"), "location"
    )
    return ranked.filter(F.col("member_rank") <= count)


def build_cluster_profiles(
    assignments: DataFrame,
    scaling: Scaling,
    rules: Sequence[LabelRule] = EPIDEMIC_RULES,
    display_names: Mapping[str, str] | None = None,
    member_order: str = "location",
) -> DataFrame:
    """Return each cluster's size, label, sample locations, most distinctive features, centroid and key statistics."""
    sorted_locations = F.sort_array(
        F.collect_list(F.struct("member_rank", "location"))
    )["location"]
    members = (
        sample_members(assignments, order=member_order)
        .groupBy("cluster")
        .agg(sorted_locations.alias("members"))
    )
    key_stats = F.filter(
        "contrasts", lambda contrast: contrast["feature"].isin(*KEY_FEATURES)
    )
    return (
        _compare_to_overall_mean(assignments, scaling)
        .join(members, "cluster")
        .select(
            "cluster",
            "n_members",
            cluster_label(
                F.col("high"), F.col("low"), F.col("n_members"), rules, display_names
            ).alias("label"),
            "members",
            F.slice("high", 1, TOP_FEATURES).alias("high_features"),
            F.slice("low", 1, TOP_FEATURES).alias("low_features"),
            "centroid",
            F.transform(
                key_stats, lambda contrast: contrast.dropFields("direction")
            ).alias("key_stats"),
        )
    )


def _compare_to_overall_mean(assignments: DataFrame, scaling: Scaling) -> DataFrame:
    """Return each cluster's `n_members`, `centroid`, `contrasts`, and `high` and `low` features in rank order.

    Ratios use raw means, because the overall mean of a z-score is zero and a ratio to it would be meaningless.
    """
    global_means = typed_literal(
        [
            {"feature": name, "mean": mean}
            for name, mean in zip(scaling.features, scaling.means)
        ],
        "array<struct<feature string, mean double>>",
    )

    def build_contrast(cluster_mean: Column, global_stats: Column) -> Column:
        ratio = F.when(
            global_stats["mean"] > 0, F.try_divide(cluster_mean, global_stats["mean"])
        )
        return F.struct(
            global_stats["feature"].alias("feature"),
            cluster_mean.alias("cluster_mean"),
            global_stats["mean"].alias("global_mean"),
            ratio.alias("ratio"),
            F.when(ratio > HIGH_RATIO, "high")
            .when(ratio < LOW_RATIO, "low")
            .alias("direction"),
        )

    sorted_contrasts_sql = "sort_array(transform(contrasts, (c, i) -> struct(-abs(c.ratio - 1), i, c AS contrast))).contrast"
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("n_members"),
        F.array(*map(F.avg, scaling.features)).alias("means"),
        F.array(*map(F.avg, z_score_column_names(scaling.features))).alias("centroid"),
    )
    return cluster_stats.withColumn(
        "contrasts", F.zip_with("means", global_means, build_contrast)
    ).withColumns(
        {
            direction: F.expr(
                f"filter({sorted_contrasts_sql}, c -> c.direction = '{direction}').feature"
            )
            for direction in ("high", "low")
        }
    )
