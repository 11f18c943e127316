"""Pairwise Pearson correlations. Each pair of columns uses the rows where both are non-null."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.columns import MEASURE_COLUMNS
from placewise.functions.aggregates import pair_count, pearson
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import measure
from placewise.plans.joins import lookup

SAFE_EXPONENT = 100


def correlate(
    df: DataFrame, group_cols: Sequence[str], pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute `n_<name>` and `r_<name>` for each named column pair, per group with non-null keys.

    If squaring would overflow or underflow, a second pass scales each column by its maximum absolute value.
    """
    df = df.dropna(subset=list(group_cols))
    group_cols = list(group_cols)
    operands = {
        (name, axis): F.col(column)
        for name, columns in pairs.items()
        for axis, column in enumerate(columns)
    }
    max_abs_cols = {key: f"peak_{index}" for index, key in enumerate(operands)}

    def build_aggregates(values: Mapping[tuple, Column]) -> list[Column]:
        return [
            agg_func(values[name, 0], values[name, 1]).alias(f"{prefix}_{name}")
            for name in pairs
            for prefix, agg_func in (("n", pair_count), ("r", pearson))
        ]

    def max_abs(name: str, axis: int) -> Column:
        return F.max(
            F.when(operands[name, 1 - axis].isNotNull(), F.abs(operands[name, axis]))
        ).alias(max_abs_cols[name, axis])

    needs_scaling = F.exists(
        F.array(*max_abs_cols.values()),
        lambda magnitude: F.abs(F.log10(magnitude)) > SAFE_EXPONENT,
    )
    unscaled_stats = df.groupBy(*group_cols).agg(
        *build_aggregates(operands), *(max_abs(*key) for key in operands)
    )
    unscaled_stats = measure(unscaled_stats, extreme=F.count_if(needs_scaling))
    if not unscaled_stats.figures.extreme:
        return unscaled_stats.frame.drop(*max_abs_cols.values())
    scaled_operands = {
        key: F.coalesce(F.try_divide(value, max_abs_cols[key]), value)
        for key, value in operands.items()
    }
    return (
        lookup(
            df,
            unscaled_stats.frame.select(*group_cols, *max_abs_cols.values()),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(*build_aggregates(scaled_operands))
    )


def compute_correlation_matrix(
    panel: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute `n` and `r` for every unordered pair of measures, with `measure_a` sorting before `measure_b`.

    Each row is exploded into its pairs of non-null values and partially aggregated within the scan task.
    One narrow aggregation covers all pairs; a column per pair would be too wide for code generation.
    """
    measure_names = sorted(measures)
    x, y = F.col("x"), F.col("y")
    # With a non-outer explode, Spark would add an empty-array filter that parses every value a second time.
    value_pairs = (
        panel.select(F.array(*measure_names).alias("row"))
        .select("row", F.posexplode_outer("row").alias("first", "x"))
        .filter(x.isNotNull())
        .select("first", "x", F.posexplode_outer("row").alias("second", "y"))
        .filter((F.col("first") < F.col("second")) & y.isNotNull())
    )
    correlations = correlate(value_pairs, ["first", "second"], {"cells": ("x", "y")})
    all_pairs = create_small_dataframe(
        panel.sparkSession,
        [(*a, *b) for a, b in combinations(enumerate(measure_names), 2)],
        "first int, measure_a string, second int, measure_b string",
    )
    matrix = all_pairs.join(correlations, ["first", "second"], "left")
    return matrix.selectExpr(
        "measure_a", "measure_b", "coalesce(n_cells, 0) AS n", "r_cells AS r"
    )
