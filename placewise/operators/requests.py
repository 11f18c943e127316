"""Batch processing of user requests. Rows that share a `request_id` are duplicates and count once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.columns import MEASURE_COLUMNS
from placewise.operators.bands import compute_quantile_lines
from placewise.operators.distributions import (
    BINS,
    DESCRIPTIVE_STATS,
    SUMMARY_STATS,
    bin_counts,
    materialize_histogram_series,
    describe,
    explode_five_dates,
    join_descriptive_stats,
)
from placewise.operators.series import chart_value
from placewise.plans.checkpoints import Measured, checkpoint
from placewise.plans.joins import lookup


def select_view_requests(requests: DataFrame, view_name: str) -> DataFrame:
    """Filter requests to one view and fill in the defaults: absolute values and a one-week step."""
    return requests.filter(F.col("view_name") == view_name).fillna(
        {"per_million": False, "week_step": 1}
    )


def request_error_reason(measures: Sequence[str] = MEASURE_COLUMNS) -> Column:
    """Return the validation error for a request's date and measure, or null if both are valid."""
    is_known_measure = F.coalesce(F.col("measure_name").isin(*measures), F.lit(False))
    return F.when(F.col("anchor_date").isNull(), "missing date").when(
        ~is_known_measure, "unknown measure"
    )


def refused_requests(requests: DataFrame, view_name: str) -> DataFrame:
    """Return the `box` or `distribution` requests that fail validation, each with a `reason`."""
    view_requests = select_view_requests(requests, view_name).select(
        "request_id", "measure_name", "anchor_date"
    )
    return (
        view_requests.withColumn("reason", request_error_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def answer_series_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one time series per requested ISO code and scale, with its count of distinct requests."""
    grouped_requests = select_view_requests(requests, "series").groupBy(
        "iso_code", "per_million"
    )
    is_per_million = F.col("per_million")
    return lookup(
        panel,
        grouped_requests.agg(F.count_distinct("request_id").alias("n_requests")),
        ["iso_code"],
    ).select(
        "iso_code",
        "per_million",
        "n_requests",
        "date",
        chart_value("total_cases", is_per_million).alias("cases"),
        chart_value("total_deaths", is_per_million).alias("deaths"),
    )


def answer_box_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute descriptive statistics for each valid `box` request's measure on each of its five dates."""
    valid_requests = select_view_requests(requests, "box").filter(
        request_error_reason().isNull()
    )
    anchors = valid_requests.selectExpr(
        "request_id", "measure_name", "anchor_date AS date", "per_million", "week_step"
    )
    views = explode_five_dates(anchors.distinct(), F.col("week_step").cast("bigint"))
    return describe(panel, views).select(
        "request_id", "slot", "date", *DESCRIPTIVE_STATS
    )


def answer_band_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each distinct requested quantile of country-level total cases for every date."""
    band_requests = select_view_requests(requests, "bands").withColumnRenamed(
        "quantile_level", "level"
    )
    return compute_quantile_lines(panel, band_requests).selectExpr(
        "level AS quantile_level", "per_million", "date", "quantile AS quantile_value"
    )


def answer_distribution_requests(
    daily_stats: DataFrame | Measured, requests: DataFrame
) -> DataFrame:
    """Join each `distribution` request to the output of `describe_all_dates`, with `status` ok, empty or invalid."""
    return join_descriptive_stats(
        _build_distribution_views(requests), daily_stats
    ).select("request_id", _request_status(), *SUMMARY_STATS)


def answer_histogram_requests(panel: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `status`, the `SUMMARY_STATS` of raw values and a histogram for each `distribution` request.

    The histogram covers the same rows scaled per million. `lo`, `hi` and `bin_counts` (one entry per bin) are
    populated only when the status is ok.
    """
    views = checkpoint(_build_distribution_views(requests))
    series = materialize_histogram_series(panel, views)
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias(
        "filled"
    )
    histograms = (
        bin_counts(series, views)
        .groupBy("date", "measure_name", "low", "high")
        .agg(counts_by_bin)
    )
    counts_sql = f"IF(filled IS NULL, array(), transform(sequence(1, {BINS}), bin -> coalesce(filled[bin], 0)))"
    return lookup(
        describe(series, views), histograms, ["date", "measure_name"], "left"
    ).select(
        "request_id",
        _request_status(),
        *SUMMARY_STATS,
        *map(F.expr, ("low AS lo", "high AS hi", f"{counts_sql} AS bin_counts")),
    )


def _build_distribution_views(requests: DataFrame) -> DataFrame:
    unique_requests = (
        select_view_requests(requests, "distribution")
        .select("request_id", "measure_name", "anchor_date")
        .distinct()
    )
    return unique_requests.withColumns(
        {"date": F.col("anchor_date"), "per_million": F.lit(False)}
    )


def _request_status() -> Column:
    return (
        F.when(request_error_reason().isNotNull(), "invalid")
        .when(F.col("n") == 0, "empty")
        .otherwise("ok")
        .alias("status")
    )
