"""Per-date distributions of country values: quantile bands and outlier places."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.columns import MEASURE_COLUMNS, RATE_COLUMNS
from placewise.operators.distributions import outlier_conditions
from placewise.operators.measures import (
    drop_rollups,
    build_positive_series,
    series_name,
    split_series_name,
)
from placewise.operators.quantiles import (
    QUARTILES,
    WideSeries,
    compute_quantiles,
    summarize,
)
from placewise.plans.joins import lookup

BAND_LEVELS = {**QUARTILES, "p90": 0.9}
REPORT_LEVELS = {"p25": 0.25, "p40": 0.4, "median": 0.5, "p75": 0.75, "p90": 0.9}


def build_country_series(
    panel: DataFrame,
    measures: Sequence[str],
    per_million: bool,
    rates: Sequence[str] = RATE_COLUMNS,
) -> WideSeries:
    """Build series from the positive values of dated country rows. `rates` are never scaled per million."""
    return build_positive_series(
        drop_rollups(panel),
        [(name, per_million and name not in rates) for name in measures],
    )


def compute_quantile_bands(
    panel: DataFrame,
    measures: Sequence[str] = ("total_cases",),
    levels: Mapping[str, float | None] = BAND_LEVELS,
    *,
    per_million: bool = False,
    rates: Sequence[str] = RATE_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n`, `mean`, `std`, exact quantiles and the standard deviation band per measure, `by` and date.

    A level that is None or outside [0, 1] gives a null column, so an invalid setting affects only that quantile.
    """
    valid_levels = {
        name: level
        for name, level in levels.items()
        if level is not None and 0 <= level <= 1
    }
    series = build_country_series(panel, measures, per_million, rates)
    summary = split_series_name(summarize(series, ["date", *by], valid_levels))
    quantile_columns = [
        F.col(name) if name in valid_levels else F.lit(None).cast("double").alias(name)
        for name in levels
    ]
    return with_deviation_band(
        summary.select(
            "measure_name", *by, "date", "n", "mean", "std", *quantile_columns
        )
    )


def count_reporting_places(
    panel: DataFrame,
    measures: Sequence[str],
    *,
    per_million: bool = False,
    rates: Sequence[str] = RATE_COLUMNS,
) -> DataFrame:
    """Count the distinct ISO codes contributing to `compute_quantile_bands`, as `n_places` per `measure_name` and `date`."""
    series = build_country_series(panel, measures, per_million, rates)
    per_place = series.frame.groupBy("date", "iso_code").agg(
        *(F.count(name).alias(name) for name in series.names)
    )
    counts = (
        F.count(F.when(F.col(name) > 0, F.col("iso_code"))).alias(name)
        for name in series.names
    )
    per_date = WideSeries(per_place.groupBy("date").agg(*counts), series.names).unpivot(
        ["date"]
    )
    return split_series_name(per_date).selectExpr(
        "measure_name", "date", "value AS n_places"
    )


def with_deviation_band(summary: DataFrame) -> DataFrame:
    """Add a band of one `std` around `mean`, with the lower bound clipped at 0. A single value has a `std` of 0."""
    mean = F.col("mean")
    std = F.coalesce("std", F.lit(0.0))
    return summary.withColumns(
        {
            "std": std,
            "band_lower": F.greatest(mean - std, F.lit(0.0)),
            "band_upper": mean + std,
        }
    )


def sketched_bands(
    panel: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    levels: Mapping[str, float] = BAND_LEVELS,
    *,
    per_million: bool = False,
    rank_error: float = 0.005,
) -> DataFrame:
    """Compute bands in a single scan: exact `n` and `mean`, and approximate quantiles within `rank_error` in rank."""
    sketch = F.percentile_approx("value", list(levels.values()), int(1 / rank_error))
    summary = (
        build_country_series(panel, measures, per_million)
        .unpivot(["date"])
        .groupBy("date", "series")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            sketch.alias("sketch"),
        )
    )
    quantile_columns = (F.col("sketch")[i].alias(name) for i, name in enumerate(levels))
    return split_series_name(summary).select(
        "measure_name", "date", "n", "mean", *quantile_columns
    )


def compute_quantile_lines(
    panel: DataFrame, line_specs: DataFrame, measure: str = "total_cases"
) -> DataFrame:
    """Compute the exact `quantile` per date for each distinct (`level`, `per_million`) row of `line_specs`."""
    series = build_positive_series(
        drop_rollups(panel), [(measure, False), (measure, True)]
    )
    valid_specs = line_specs.filter(F.col("level").between(0, 1))
    levels = valid_specs.select(
        "level", series_name(F.lit(measure), F.col("per_million")).alias("series")
    ).distinct()
    return split_series_name(compute_quantiles(series, ["date"], levels))


def find_outlier_places(
    panel: DataFrame, measure: str = "total_cases", *, per_million: bool = True
) -> DataFrame:
    """Find places outside the box-plot fences on any date, with counts per side and the first and last outlier dates."""
    series = build_country_series(panel, [measure], per_million)
    quartiles = summarize(series, ["date"], {"p25": 0.25, "p75": 0.75})
    values = series.unpivot(["location", "date"])
    is_below, is_above = outlier_conditions()
    outlier_date = F.when(is_below | is_above, F.col("date"))
    return (
        lookup(
            values.filter(F.col("location").isNotNull()),
            quartiles.select("date", "p25", "p75"),
            ["date"],
        )
        .groupBy("location")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(is_below).alias("n_below"),
            F.count_if(is_above).alias("n_above"),
            F.min(outlier_date).alias("first_date"),
            F.max(outlier_date).alias("last_date"),
        )
        .filter(F.col("first_date").isNotNull())
    )
