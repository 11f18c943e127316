"""Precompute world map data for every reported date so that any single date can be served."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from placewise.operators.series import build_daily_maps, filter_by_dates
from placewise.sources.outputs import load, write_partitioned_by_month


def write_daily_maps(panel: DataFrame, out: str) -> DataFrame:
    """Write the output of `build_daily_maps` to the `maps` table, partitioned by month, and read it back."""
    return write_partitioned_by_month(build_daily_maps(panel), out, "maps")


def read_daily_map(
    spark: SparkSession, out: str, date: datetime.date, per_million: bool = False
) -> DataFrame:
    """Read `iso_code`, `location`, `log_cases` and `log_deaths` for one date. Returns no rows if it has no reports.

    Only the partition for that date's month is scanned.
    """
    suffix = "_per_million" if per_million else ""
    day_df = filter_by_dates(load(spark, out, "maps", keep_month=True), [date])
    return day_df.selectExpr(
        "iso_code",
        "location",
        f"log_cases{suffix} AS log_cases",
        f"log_deaths{suffix} AS log_deaths",
    )
