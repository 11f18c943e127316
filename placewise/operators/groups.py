"""Deduplicate and join location-to-cluster assignments, whether manually maintained or fitted by a model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.columns import UNASSIGNED_CLUSTER
from placewise.plans.joins import lookup


def deduplicate_assignments(place_groups: DataFrame) -> DataFrame:
    """Return `location` and `cluster` from a manually maintained list, keeping each location's earliest entry."""
    valid_df = place_groups.filter(F.col("location").isNotNull())
    return valid_df.groupBy("location").agg(
        F.min_by("group_no", "entry_id").alias("cluster")
    )


def join_cluster_assignments(df: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add `cluster` to each row by left-joining `assignment`, which must have one row per location.

    Unmatched locations get `UNASSIGNED_CLUSTER`, the same label as noise points; `is_assigned` distinguishes them.
    """
    joined = lookup(df, assignment.select("location", "cluster"), ["location"], "left")
    return joined.withColumns(
        {
            "is_assigned": F.col("cluster").isNotNull(),
            "cluster": F.coalesce("cluster", F.lit(UNASSIGNED_CLUSTER)),
        }
    )
