"""Agreement metrics between clusterings, computed from contingency counts without enumerating point pairs."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.columns import UNASSIGNED_CLUSTER


def compute_agreement_metrics(
    labelled_df: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Return one row of agreement metrics for each pair of `methods`, which name cluster label columns.

    Reports the number of point pairs that share a cluster under each method and under both, the Rand index,
    the adjusted Rand index (Hubert and Arabie, 1985), and mutual information normalized by the mean of the
    two entropies. The last three are 1 for identical clusterings. Noise points count as singleton clusters.
    """
    pair_cols = ["method_a", "method_b"]
    comparisons = [
        F.struct(
            F.lit(a).alias("method_a"),
            F.lit(b).alias("method_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(methods, 2)
    ]
    # The grouping sets produce the contingency table (a, b) and its marginals for a and for b.
    contingency_df = (
        labelled_df.select(F.inline(F.array(*comparisons)))
        .groupingSets(
            [[*pair_cols, "a", "b"], [*pair_cols, "a"], [*pair_cols, "b"]],
            *pair_cols,
            "a",
            "b",
        )
        .agg(F.count("*").alias("n"))
    )
    a = F.col("a")
    b = F.col("b")
    n = F.col("n").cast("double")
    is_cluster = ~a.eqNullSafe(UNASSIGNED_CLUSTER) & ~b.eqNullSafe(UNASSIGNED_CLUSTER)
    grouping_filters = {
        "a": b.isNull(),
        "b": a.isNull(),
        "both": a.isNotNull() & b.isNotNull(),
    }

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0.0))

    n_points = sum_if(n, grouping_filters["both"])
    pair_counts = {
        name: sum_if(n * (n - 1) / 2, in_set & is_cluster)
        for name, in_set in grouping_filters.items()
    }
    entropy = {
        name: (n_points * F.log(n_points) - sum_if(n * F.log(n), in_set & is_cluster))
        / n_points
        for name, in_set in grouping_filters.items()
    }
    total_pairs = n_points * (n_points - 1) / 2
    marginal_pairs = pair_counts["a"] + pair_counts["b"]
    expected_pairs = pair_counts["a"] * F.try_divide(pair_counts["b"], total_pairs)

    def divide_or_one(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(1.0))

    entropy_sum = entropy["a"] + entropy["b"]
    return contingency_df.groupBy(*pair_cols).agg(
        n_points.cast("bigint").alias("n_places"),
        *(count.alias(f"pairs_together_{name}") for name, count in pair_counts.items()),
        divide_or_one(
            total_pairs - marginal_pairs + 2 * pair_counts["both"], total_pairs
        ).alias("rand_index"),
        divide_or_one(
            pair_counts["both"] - expected_pairs, marginal_pairs / 2 - expected_pairs
        ).alias("adjusted_rand_index"),
        divide_or_one(entropy_sum - entropy["both"], entropy_sum / 2).alias(
            "normalized_mutual_information"
        ),
    )
