"""Cases and deaths per location: time series for charts and daily snapshots for maps."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.columns import MONTH_COLUMN
from placewise.functions.rates import log_scale, null_to_zero, per_million_with_fallback
from placewise.functions.vectors import typed_literal
from placewise.operators.catalogs import get_codes_at_positions, get_display_names
from placewise.plans.joins import lookup

# The published report starts with the first and eleventh ISO codes.
DEFAULT_PLACE_POSITIONS = (0, 10)
MAX_IN_LIST_DATES = 10_000


def chart_value(column_name: str, per_million: Column | bool) -> Column:
    """Return a total for charting, optionally per million. Nulls become 0 and are not forward-filled."""
    return F.when(
        F.lit(per_million), per_million_with_fallback(null_to_zero(column_name))
    ).otherwise(null_to_zero(column_name))


def place_series(
    panel: DataFrame, codes: Sequence[str], *, per_million: bool = False
) -> DataFrame:
    """Return `cases` and `deaths` for every row with one of the given ISO codes. Unknown codes yield no rows."""
    return panel.filter(F.col("iso_code").isin(list(codes))).select(
        "iso_code",
        "date",
        chart_value("total_cases", per_million).alias("cases"),
        chart_value("total_deaths", per_million).alias("deaths"),
    )


def get_series_by_position(
    panel: DataFrame, positions: Sequence[int] = DEFAULT_PLACE_POSITIONS
) -> DataFrame:
    """Return cases and deaths per million for the ISO codes at the given positions in the place directory."""
    codes = get_codes_at_positions(panel, positions)
    position_by_code = typed_literal(
        {code: position for position, code in codes.items()}, "map<string, int>"
    )
    return place_series(panel, list(codes.values()), per_million=True).select(
        position_by_code[F.col("iso_code")].alias("code_position"),
        "iso_code",
        "date",
        F.col("cases").alias("cases_per_million"),
        F.col("deaths").alias("deaths_per_million"),
    )


def get_named_series(panel: DataFrame) -> DataFrame:
    """Return absolute and per-million cases and deaths for every row with an ISO code, with the code's display name."""
    return lookup(panel, get_display_names(panel), ["iso_code"]).select(
        "iso_code",
        "display_name",
        "date",
        chart_value("total_cases", False).alias("total_cases"),
        chart_value("total_deaths", False).alias("total_deaths"),
        chart_value("total_cases", True).alias("cases_per_million"),
        chart_value("total_deaths", True).alias("deaths_per_million"),
    )


def build_map_points(
    panel: DataFrame,
    dates: DataFrame | Sequence[datetime.date],
    scales: Sequence[bool] = (False, True),
) -> DataFrame:
    """Return log-scaled cases and deaths for every row on the given dates, once per `per_million` value in `scales`."""
    is_per_million = F.col("per_million")
    return (
        filter_by_dates(panel, dates)
        .withColumn("per_million", F.explode(F.lit(list(scales))))
        .select(
            "date",
            "per_million",
            "iso_code",
            "location",
            log_scale(chart_value("total_cases", is_per_million)).alias("log_cases"),
            log_scale(chart_value("total_deaths", is_per_million)).alias("log_deaths"),
        )
    )


def build_daily_maps(panel: DataFrame) -> DataFrame:
    """Return log-scaled cases and deaths, absolute and per million, for every row with a non-null date."""
    log_columns = [
        log_scale(chart_value(f"total_{name}", per_million)).alias(
            f"log_{name}{suffix}"
        )
        for per_million, suffix in ((False, ""), (True, "_per_million"))
        for name in ("cases", "deaths")
    ]
    return panel.filter(F.col("date").isNotNull()).select(
        "date", "iso_code", "location", *log_columns
    )


def filter_by_dates(
    panel: DataFrame, dates: DataFrame | Sequence[datetime.date]
) -> DataFrame:
    """Keep the rows whose date is in `dates`, given as a sequence or a DataFrame with a `date` column.

    The dates become a literal IN filter, which enables row group skipping on a typed panel and partition pruning
    if it is partitioned by month. A DataFrame with more than `MAX_IN_LIST_DATES` dates (decades of data, so
    little could be skipped) falls back to a semi join.
    """
    if isinstance(dates, DataFrame):
        valid_dates = (
            dates.filter("date BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'")
            .select("date")
            .distinct()
        )
        collected_dates = [
            day for (day,) in valid_dates.orderBy("date").take(MAX_IN_LIST_DATES + 1)
        ]
        if len(collected_dates) > MAX_IN_LIST_DATES:
            return lookup(panel, valid_dates, ["date"], "left_semi").drop(MONTH_COLUMN)
        dates = collected_dates
    if MONTH_COLUMN in panel.columns:
        panel = panel.filter(
            _date_in_list(MONTH_COLUMN, {day.replace(day=1) for day in dates})
        ).drop(MONTH_COLUMN)
    return panel.filter(_date_in_list("date", dates))


def _date_in_list(column_name: str, dates: Iterable[datetime.date]) -> Column:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column_name} IN ({date_literals})" if date_literals else "false")
