"""Build the measure series that all statistics are computed from."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.rates import per_million
from placewise.operators.quantiles import WideSeries
from placewise.sources.panel import require_columns

_SCALE_SUFFIXES = {False: " absolute", True: " per million"}


def drop_rollups(panel: DataFrame) -> DataFrame:
    """Keep only country-level rows. Regional rollups have a null continent."""
    return panel.filter(F.col("continent").isNotNull())


def build_positive_series(
    panel: DataFrame, scaled_measures: Iterable[tuple[str, bool]]
) -> WideSeries:
    """Build one series per (measure, is per million) pair. Per-million values require a population.

    Only positive values with a non-null date are included. Zeros, negative corrections and placeholder values
    carry no information about locations affected by the epidemic.
    """
    scaled_measures = list(scaled_measures)
    measures = list(dict.fromkeys(name for name, _ in scaled_measures))
    require_columns(panel, measures)
    if "population" not in panel.columns:
        panel = panel.withColumn("population", F.lit(None).cast("double"))
    positive_columns = {
        name: F.expr(f"IF(date IS NOT NULL AND `{name}` > 0, `{name}`, NULL)")
        for name in measures
    }
    series_columns = {
        name
        + _SCALE_SUFFIXES[is_scaled]: (
            per_million(F.col(name)) if is_scaled else F.col(name)
        )
        for name, is_scaled in scaled_measures
    }
    return WideSeries(
        panel.withColumns(positive_columns).withColumns(series_columns),
        list(series_columns),
    )


def series_name(measure: Column, is_per_million: Column) -> Column:
    """Return the series name that `build_positive_series` uses for a measure and scale."""
    return F.concat(
        measure,
        F.when(is_per_million, _SCALE_SUFFIXES[True]).otherwise(_SCALE_SUFFIXES[False]),
    )


def parse_measure_name(series: str) -> str:
    """Extract the measure name from a series name produced by `build_positive_series`."""
    return series.partition(" ")[0]


def split_series_name(df: DataFrame) -> DataFrame:
    """Replace the `series` column with the `measure_name` and `per_million` columns parsed from it."""
    name = F.col("series")
    parsed_columns = {
        "measure_name": F.substring_index(name, " ", 1),
        "per_million": name.endswith(_SCALE_SUFFIXES[True]),
    }
    return df.withColumns(parsed_columns).drop("series")
