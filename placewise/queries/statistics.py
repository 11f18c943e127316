"""Queries for the panel's catalogs, time series, distributions, quantile bands and correlations."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placewise.columns import MEASURE_COLUMNS
from placewise.jobs.maps import write_daily_maps
from placewise.operators import (
    bands,
    catalogs,
    correlation,
    distributions,
    requests,
    series,
)
from placewise.operators.groups import deduplicate_assignments, join_cluster_assignments
from placewise.operators.measures import drop_rollups
from placewise.plans.checkpoints import new_scratch_dir
from placewise.plans.parallel import run_concurrently
from placewise.sources.datasets import (
    read_panel,
    read_panel_for_dates,
    read_study_dates,
    read_table,
    read_wide_panel,
)
from placewise.sources.outputs import store


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per place code with its display name and position in code order."""
    return catalogs.build_directory(read_panel(spark, data_dir))


def date_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported date, flagged as active if new cases were recorded on it."""
    return catalogs.summarize_dates(read_panel(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of every column for each place."""
    panel_df = read_wide_panel(spark, data_dir)
    return catalogs.get_latest_values(
        panel_df, [name for name in panel_df.columns if name != "location"]
    )


def preset_place_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases and deaths per million for the first and eleventh place codes, for the report's opening charts."""
    return series.get_series_by_position(read_panel(spark, data_dir))


def place_series_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each place's cases and deaths, absolute and per million, sorted by code and date."""
    sorted_df = catalogs.sort_by_code_and_date(
        series.get_named_series(read_panel(spark, data_dir))
    )
    return store(sorted_df, out or new_scratch_dir(spark, "series"), "place_series")


def map_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scaled cases and deaths per place and study date, for the world map."""
    return series.build_map_points(
        read_panel_for_dates(spark, data_dir), read_study_dates(spark, data_dir)
    )


def map_any_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write world map data for every reported date, so `read_daily_map` can read any date on either scale."""
    return write_daily_maps(
        read_panel(spark, data_dir), out or new_scratch_dir(spark, "maps")
    )


def distribution_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each measure's raw values across places on each study date."""
    views_df = distributions.build_views(
        read_study_dates(spark, data_dir), MEASURE_COLUMNS, [False]
    )
    return distributions.compute_daily_summaries(
        read_panel_for_dates(spark, data_dir), views_df
    )


def distribution_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram per measure and study date, scaling non-rate measures per million."""
    views_df = distributions.build_views(
        read_study_dates(spark, data_dir), MEASURE_COLUMNS, [True]
    )
    return distributions.histograms(read_panel_for_dates(spark, data_dir), views_df)


def total_cases_five_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize countries' total cases on each study date and one and two weeks before and after it."""
    summary_df = _apply_around_study_dates(
        spark, data_dir, distributions.five_date_descriptions, ["total_cases"]
    )
    return summary_df.drop("measure_name")


def new_cases_five_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize countries' new cases on each study date and one and two weeks before and after it."""
    summary_df = _apply_around_study_dates(
        spark, data_dir, distributions.five_date_descriptions, ["new_cases"]
    )
    return summary_df.drop("measure_name")


def all_measures_five_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every measure on the five dates centred on each study date, including rollup rows."""
    return _apply_around_study_dates(
        spark,
        data_dir,
        distributions.five_date_descriptions,
        MEASURE_COLUMNS,
        rollups=True,
    )


def five_date_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled box plot data points: each country's total cases around each study date."""
    measures = ["total_cases"]
    views_df = distributions.explode_five_dates(
        distributions.build_views(read_study_dates(spark, data_dir), measures, [False])
    )
    return distributions.select_box_plot_points(
        read_panel_for_dates(spark, data_dir), views_df, measures, rollups=False
    ).selectExpr(
        "anchor_date",
        "offset_days",
        "date",
        "iso_code",
        "location",
        "value AS total_cases",
        "value_per_million AS cases_per_million",
    )


def box_whiskers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for countries' total and new cases around each study date."""
    return _apply_around_study_dates(
        spark, data_dir, distributions.five_date_boxes, ["total_cases", "new_cases"]
    )


def all_measures_box_whiskers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for every measure around each study date, including rollup rows."""
    return _apply_around_study_dates(
        spark, data_dir, distributions.five_date_boxes, MEASURE_COLUMNS, rollups=True
    )


def quantile_bands_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean, deviation band, quartiles and 90th percentile of countries' total cases."""
    return bands.compute_quantile_bands(read_panel(spark, data_dir)).drop(
        "measure_name"
    )


def quantile_bands_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bands of countries' total cases per million, with the report's 40th and 90th percentiles."""
    panel_df = read_panel(spark, data_dir)
    return bands.compute_quantile_bands(
        panel_df, levels=bands.REPORT_LEVELS, per_million=True
    ).drop("measure_name")


def all_measures_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantile bands for every measure, scaling non-rate measures per million."""
    return bands.compute_quantile_bands(
        read_wide_panel(spark, data_dir), MEASURE_COLUMNS, per_million=True
    )


def approx_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantile bands of every measure's raw values in a single scan, with at most 1% rank error."""
    return bands.sketched_bands(read_wide_panel(spark, data_dir))


def cluster_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantile bands of cases per million for each manually curated group."""
    assignments_df = deduplicate_assignments(
        read_table(spark, data_dir, "place_groups")
    )
    panel_df = join_cluster_assignments(read_panel(spark, data_dir), assignments_df)
    return bands.compute_quantile_bands(
        panel_df, per_million=True, by=["cluster"]
    ).drop("measure_name")


def habitual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries whose cases per million fall outside the box plot fences, with their outlier frequency."""
    return bands.find_outlier_places(read_panel(spark, data_dir))


def requested_place_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series requested by users, deduplicating requests by place and scale."""
    return requests.answer_series_requests(
        read_panel(spark, data_dir), read_table(spark, data_dir, "view_requests")
    )


def requested_five_dates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return results for users' box plot requests and write rejected requests to `refused_requests`."""
    requests_df = read_table(spark, data_dir, "view_requests")
    rejected_df = requests.refused_requests(requests_df, "box")
    results_df, _ = run_concurrently(
        spark,
        lambda: requests.answer_box_requests(
            read_panel_for_dates(spark, data_dir), requests_df
        ),
        lambda: store(
            rejected_df, out or new_scratch_dir(spark, "requests"), "refused_requests"
        ),
    )
    return results_df


def requested_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50-bin histograms and summary statistics for users' distribution requests."""
    requests_df = read_table(spark, data_dir, "view_requests")
    return requests.answer_histogram_requests(
        read_panel_for_dates(spark, data_dir), requests_df
    )


def requested_quantile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-requested percentiles of total cases for all dates."""
    return requests.answer_band_requests(
        read_panel(spark, data_dir), read_table(spark, data_dir, "view_requests")
    )


def cases_deaths_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between cases and deaths per place, for both total and new counts."""
    column_pairs = {
        "total": ("total_cases", "total_deaths"),
        "new": ("new_cases", "new_deaths"),
    }
    correlations_df = correlation.correlate(
        read_panel(spark, data_dir), ["iso_code"], column_pairs
    )
    return correlations_df.withColumnsRenamed(
        {"n_total": "n_total_pairs", "n_new": "n_new_pairs"}
    )


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations over the whole panel to identify redundant measures."""
    return correlation.compute_correlation_matrix(read_wide_panel(spark, data_dir))


def hdi_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate countries' Human Development Index with their cases and deaths per million on each date."""
    column_pairs = {
        name: ("human_development_index", f"total_{name}_per_million")
        for name in ("cases", "deaths")
    }
    return correlation.correlate(
        drop_rollups(read_panel(spark, data_dir)), ["date"], column_pairs
    )


def _apply_around_study_dates(
    spark: SparkSession,
    data_dir: str,
    operator: Callable,
    measures: Sequence[str],
    rollups: bool = False,
) -> DataFrame:
    anchor_views_df = distributions.build_views(
        read_study_dates(spark, data_dir), measures
    )
    return operator(
        read_panel_for_dates(spark, data_dir),
        anchor_views_df,
        measures,
        rollups=rollups,
    )
