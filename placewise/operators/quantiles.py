"""Exact quantiles and descriptive statistics for groups of any size.

Spark's `percentile` collects an entire group in one task. This module does so only if a first scan shows that every
group is small; otherwise it delegates to `selection`. In both cases the input is scanned at most twice, and the
quantile at level q is linearly interpolated at position q * (n - 1) of the n sorted values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.operators.selection import (
    fits_in_one_task,
    sketch,
    tally,
    select_values_at_ranks,
)
from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import lookup
from placewise.sources.files import is_small_input

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
SMALL_INPUT_BYTES = 64 * 2**20


@dataclass(frozen=True)
class WideSeries:
    """Series in wide format: each column of `frame` listed in `names` holds doubles, with null for missing values.

    Unpivoting is deferred as long as possible, since aggregating one wide row is much cheaper than many narrow rows.
    """

    frame: DataFrame
    names: Sequence[str]

    def unpivot(self, keep: Sequence[str]) -> DataFrame:
        """Convert to long format: one row per non-null value, with the `keep` columns, `series` and `value`."""
        return self.frame.unpivot(
            list(keep), list(self.names), "series", "value"
        ).dropna(subset="value")


def summarize(
    series: WideSeries,
    keys: Sequence[str],
    levels: Mapping[str, float],
    *,
    abs_deviation: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute `n`, `mean`, sample `std`, `min_value`, `max_value` and quantiles per non-empty group and `series`.

    Keys must be non-null on rows that have values. `abs_deviation` adds `mean_abs_dev`, the mean absolute
    deviation from the mean. Pass a known upper bound on group size as `largest_group` to skip counting the groups.
    """
    if not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(f"Quantile levels must lie between 0 and 1: {dict(levels)}")
    series, sketches = _sketch_if_large(series, keys, largest_group)
    if sketches is None:
        return _summarize_by_sorting(series, keys, levels, abs_deviation)
    summary = _summarize_by_selection(
        series.unpivot(keys), [*keys, "series"], sketches, levels
    )
    return summary if abs_deviation else summary.drop("mean_abs_dev")


def compute_quantiles(
    series: WideSeries, keys: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Compute quantiles at levels given in a DataFrame, returning the keys, `series`, `level` and `quantile`.

    `levels` must have distinct rows of `level` plus its join keys: `series`, a subset of `keys`, or both.
    """
    join_keys = levels.drop("level").columns
    group_keys = [*keys, "series"]
    series, sketches = _sketch_if_large(series, keys)
    if sketches is None:
        joined = lookup(_build_sorted_groups(series, keys), levels, join_keys)
        return joined.select(
            *group_keys, "level", _quantile_of_sorted("level").alias("quantile")
        )
    ranks = _explode_bracketing_ranks(
        lookup(sketches.select(*group_keys, "n"), levels, join_keys)
    )
    return _interpolate_quantiles(
        tally(series.unpivot(keys), group_keys, sketches, ranks), group_keys, ranks
    )


def mean_abs_deviation(
    values: DataFrame, keys: Sequence[str], means: DataFrame | None = None
) -> DataFrame:
    """Compute `mean_abs_dev` of `value` around each group's `mean`, using precomputed `means` if provided."""
    means = (
        values.groupBy(*keys).agg(F.avg("value").alias("mean"))
        if means is None
        else means
    )
    deviation = F.abs(F.col("value") - F.col("mean"))
    return (
        lookup(values, means, keys)
        .groupBy(*keys)
        .agg(F.avg(deviation).alias("mean_abs_dev"))
    )


def _sketch_if_large(
    series: WideSeries, keys: Sequence[str], largest_group: int | None = None
) -> tuple[WideSeries, DataFrame | None]:
    """Return the series to use downstream and a `sketch` per non-empty group, or None if every group is small.

    For a small input, only rows per key are counted, which is faster. If a group turns out to be large, the second
    scan checkpoints the input and selection reads from the checkpoint.
    """
    if largest_group is None and is_small_input(
        series.frame.select(), SMALL_INPUT_BYTES
    ):
        largest_group = _collect_max_count(series.frame.groupBy(*keys).count(), "count")
        if not fits_in_one_task(largest_group):
            series = WideSeries(
                checkpoint(series.frame.select(*keys, *series.names)), series.names
            )
    if largest_group is not None and fits_in_one_task(largest_group):
        return series, None
    wide_sketches = series.frame.groupBy(*keys).agg(
        *(sketch(name).alias(name) for name in series.names)
    )
    sketches = (
        WideSeries(wide_sketches, series.names)
        .unpivot(keys)
        .select(*keys, "series", "value.*")
    )
    sketches = checkpoint(sketches.filter("n > 0"))
    return series, (
        None if fits_in_one_task(_collect_max_count(sketches, "n")) else sketches
    )


def _collect_max_count(counts: DataFrame, name: str) -> int:
    return max(
        (count for (count,) in counts.select(name).orderBy(F.desc(name)).take(1)),
        default=0,
    )


def _interpolate(lower: str, upper: str, position: str) -> Column:
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def _quantile_of_sorted(level: str) -> Column:
    position = f"{level} * (n - 1)"
    return _interpolate(
        f"sorted[floor({position})]", f"sorted[ceil({position})]", position
    )


def _build_sorted_groups(series: WideSeries, keys: Sequence[str]) -> DataFrame:
    value_lists = series.frame.groupBy(*keys).agg(
        *(F.expr(f"collect_list(`{name}`) AS `{name}`") for name in series.names)
    )
    groups = (
        WideSeries(value_lists, series.names).unpivot(keys).filter("size(value) > 0")
    )
    return groups.select(
        *keys,
        "series",
        F.expr("bigint(size(value)) AS n"),
        F.expr("sort_array(value) AS sorted"),
    )


def _summarize_by_sorting(
    series: WideSeries,
    keys: Sequence[str],
    levels: Mapping[str, float],
    abs_deviation: bool,
) -> DataFrame:
    def build_sum_sql(term: str) -> str:
        return f"aggregate(sorted, 0D, (total, x) -> total + {term})"

    # Normalize deviations by the range before squaring to avoid overflow and underflow.
    scale = F.expr("ifnull(nullif(sorted[n - 1] - sorted[0], 0), 1)")
    columns = {
        "std": F.expr(
            f"unit * sqrt(try_divide({build_sum_sql('pow((x - mean) / unit, 2)')}, n - 1))"
        ),
        "min_value": F.expr("sorted[0]"),
        "max_value": F.expr("sorted[n - 1]"),
        **{
            name: _quantile_of_sorted(f"{float(level)}D")
            for name, level in levels.items()
        },
    }
    if abs_deviation:
        columns["mean_abs_dev"] = F.expr(f"{build_sum_sql('abs(x - mean)')} / n")
    # Sum offsets from the minimum so that the mean is exact when all values are equal.
    mean = F.expr(f"sorted[0] + {build_sum_sql('(x - sorted[0])')} / n")
    groups = _build_sorted_groups(series, keys).withColumns(
        {"mean": mean, "unit": scale}
    )
    return groups.withColumns(columns).drop("sorted", "unit")


def _summarize_by_selection(
    values: DataFrame, keys: list[str], sketches: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    distinct_levels = F.lit(
        sorted({float(level) for level in levels.values()}) or [0.0]
    )
    ranks = _explode_bracketing_ranks(
        sketches.select(*keys, "n", F.explode(distinct_levels).alias("level"))
    )
    value_counts = tally(values, keys, sketches, ranks)
    pivot_columns = [
        F.max(F.when(F.col("level") == q, F.col("quantile"))).alias(name)
        for name, q in levels.items()
    ]
    quantiles = (
        _interpolate_quantiles(value_counts, keys, ranks)
        .groupBy(*keys)
        .agg(F.count("*"), *pivot_columns)
    )
    deviation_sums = value_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("distances", "squares"))
    )
    std = F.expr("(max_value - min_value) * sqrt(try_divide(squares, n - 1)) AS std")
    mean_abs_dev = F.expr("(max_value - min_value) * (distances / n) AS mean_abs_dev")
    summary = sketches.join(quantiles, keys).join(deviation_sums, keys)
    return summary.select(
        *keys, "n", "mean", std, "min_value", "max_value", *levels, mean_abs_dev
    )


def _explode_bracketing_ranks(group_levels: DataFrame) -> DataFrame:
    """Replace `n` with the quantile `position` for `level`, and explode its floor and ceiling into `rank`."""
    positions = group_levels.withColumn("position", F.expr("level * (n - 1)")).drop("n")
    return positions.withColumn(
        "rank", F.explode(F.array(F.floor("position"), F.ceil("position")))
    )


def _interpolate_quantiles(
    value_counts: DataFrame, keys: Sequence[str], ranks: DataFrame
) -> DataFrame:
    return (
        select_values_at_ranks(value_counts, keys, ranks)
        .groupBy(*keys, "level", "position")
        .agg(_interpolate("min(value)", "max(value)", "position").alias("quantile"))
        .drop("position")
    )
