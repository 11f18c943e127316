"""Daily distributions of a measure across locations: summary statistics, histograms and box plots.

Operators take a DataFrame of *views*, each specifying a `measure_name`, a `date` and a `per_million`
flag. All views share a single scan of their dates, and duplicate views are computed once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.columns import MEASURE_COLUMNS, RATE_COLUMNS
from placewise.functions.rates import per_million, per_million_with_fallback
from placewise.operators.measures import (
    drop_rollups,
    parse_measure_name,
    build_positive_series,
    series_name,
    split_series_name,
)
from placewise.operators.quantiles import QUARTILES, WideSeries, summarize
from placewise.operators.selection import fits_in_one_task
from placewise.operators.series import filter_by_dates
from placewise.plans.checkpoints import Measured, checkpoint, measure
from placewise.plans.joins import with_size_bound, lookup
from placewise.sources.panel import require_columns

VIEW_KEY = ("measure_name", "date", "per_million")
FIVE_DATE_KEY = ("measure_name", "anchor_date", "per_million", "offset_days", "date")
SUMMARY_STATS = ("n", "mean", "median", "min_value", "max_value", "std", "mean_abs_dev")
DESCRIPTIVE_STATS = (
    "n",
    "mean",
    "std",
    "min_value",
    "p25",
    "median",
    "p75",
    "max_value",
    "mean_abs_dev",
)

BINS = 50
WINDOW_OFFSETS = (2, 1, 0, -1, -2)
WHISKER_IQR_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MaterializedSeries:
    """The materialized `series` for the distinct views in `wanted`, reusable across operators on those views."""

    series: WideSeries
    wanted: Measured


def build_views(
    dates: DataFrame, measures: Sequence[str], scales: Sequence[bool] = (False, True)
) -> DataFrame:
    """Explode `dates` into one row per input row, measure and `per_million` value."""
    by_measure = dates.withColumn("measure_name", F.explode(F.lit(list(measures))))
    return by_measure.withColumn("per_million", F.explode(F.lit(list(scales))))


def explode_five_dates(anchors: DataFrame, week_step: Column | int = 1) -> DataFrame:
    """Explode each row into its `date` and two steps before and after it, whether or not those dates have data.

    The input date is renamed to `anchor_date`. Adds `slot` (-2 to 2), `offset_days` and the shifted `date`,
    which is null outside the years 1 to 9999.
    """
    epoch_day = F.unix_date("anchor_date") + F.col("offset_days")
    is_valid_date = epoch_day.between(
        F.expr("unix_date(DATE '0001-01-01')"), F.expr("unix_date(DATE '9999-12-31')")
    )
    return (
        anchors.withColumnRenamed("date", "anchor_date")
        .withColumn("slot", F.explode(F.lit(list(WINDOW_OFFSETS))))
        .withColumn("offset_days", F.col("slot") * 7 * week_step)
        .withColumn(
            "date", F.date_from_unix_date(F.when(is_valid_date, epoch_day).cast("int"))
        )
    )


def materialize_series(
    panel: DataFrame,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
    with_population: bool = False,
) -> MaterializedSeries:
    """Materialize the series requested by `views` in one scan. Each series is null outside its requested dates."""
    is_valid_view = (
        F.col("measure_name").isin(*measures) & F.col("per_million").isNotNull()
    )
    requested_series = F.collect_set(
        F.when(is_valid_view, F.struct("measure_name", "per_million"))
    )
    distinct_views = measure(views.select(*VIEW_KEY).distinct(), asked=requested_series)
    series_keys = sorted(distinct_views.figures.asked) or [(measures[0], False)]
    measure_counts = Counter(name for name, _ in series_keys)
    require_columns(panel, list(measure_counts))
    input_cols = ["date", *measure_counts]
    if "population" in panel.columns and (
        with_population or any(is_scaled for _, is_scaled in series_keys)
    ):
        input_cols = list(dict.fromkeys([*input_cols, "population"]))

    # Filter by date and measure first to avoid parsing values that were not requested.
    filtered = filter_by_dates(
        panel if rollups else drop_rollups(panel), distinct_views.frame
    ).select(*input_cols)
    filtered = _mask_unrequested_values(
        filtered,
        [name for name in measure_counts if name != "population"],
        distinct_views,
        F.col("measure_name"),
    )
    series = build_positive_series(checkpoint(filtered), series_keys)
    # A column shared by two series (a measure on both scales, or the population) is masked separately for each.
    shared_series = [
        name
        for name in series.names
        if measure_counts[parse_measure_name(name)] > 1
        or parse_measure_name(name) == "population"
    ]
    masked = _mask_unrequested_values(
        series.frame,
        shared_series,
        distinct_views,
        series_name(F.col("measure_name"), F.col("per_million")),
    )
    return MaterializedSeries(WideSeries(masked, series.names), distinct_views)


def describe(
    panel: DataFrame | MaterializedSeries,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
) -> DataFrame:
    """Add `DESCRIPTIVE_STATS` over each view's positive values. A view with no positive values has `n` = 0.

    `measures` lists the columns that views may reference; only the referenced ones are read.
    `panel` may also be the result of `materialize_series` for the same views.
    """
    materialized = (
        panel
        if isinstance(panel, MaterializedSeries)
        else materialize_series(panel, views, measures, rollups=rollups)
    )
    stats = split_series_name(_summarize_dates(materialized.series, abs_deviation=True))
    return join_descriptive_stats(
        views, with_size_bound(stats, materialized.wanted.rows)
    )


def describe_all_dates(
    panel: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Precompute `DESCRIPTIVE_STATS` of the raw values for every date and measure, including roll-ups."""
    series = build_positive_series(panel, product(measures, [False]))
    return split_series_name(summarize(series, ["date"], QUARTILES, abs_deviation=True))


def join_descriptive_stats(views: DataFrame, stats: DataFrame | Measured) -> DataFrame:
    """Left join the `DESCRIPTIVE_STATS` in `stats` onto `views`. Unmatched views have `n` = 0."""
    joined = lookup(views, stats, VIEW_KEY, "left").withColumn(
        "n", F.coalesce("n", F.lit(0))
    )
    return joined.select(*views.columns, *DESCRIPTIVE_STATS)


def compute_daily_summaries(
    panel: DataFrame, views: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return `date`, `measure_name` and the `SUMMARY_STATS` of each view's raw values, including roll-ups."""
    raw_views = views.withColumn("per_million", F.lit(False))
    return describe(panel, raw_views, measures).select(
        "date", "measure_name", *SUMMARY_STATS
    )


def five_date_descriptions(
    panel: DataFrame,
    anchors: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
) -> DataFrame:
    """Compute `DESCRIPTIVE_STATS` for each view in `anchors` on its date and one and two weeks before and after."""
    return describe(
        panel, explode_five_dates(anchors), measures, rollups=rollups
    ).select(*FIVE_DATE_KEY, *DESCRIPTIVE_STATS)


def box_plots(
    panel: DataFrame,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
) -> DataFrame:
    """Compute the box statistics, whiskers and low and high outlier counts for each view that has values."""
    materialized = materialize_series(panel, views, measures, rollups=rollups)
    series = materialized.series
    distinct_views = materialized.wanted
    keys = ["date", "series"]
    max_groups = distinct_views.rows * len(series.names)
    box_stats = _summarize_dates(series).select(*keys, "n", "mean", "std", *QUARTILES)
    is_low_outlier, is_high_outlier = outlier_conditions()
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, F.col("value"))
    whiskers = (
        lookup(series.unpivot(["date"]), with_size_bound(box_stats, max_groups), keys)
        .groupBy(*box_stats.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.count_if(is_low_outlier).alias("n_below"),
            F.count_if(is_high_outlier).alias("n_above"),
        )
    )
    plots = lookup(
        views, with_size_bound(split_series_name(whiskers), max_groups), VIEW_KEY
    )
    return plots.select(*views.columns, *whiskers.drop(*keys).columns)


def five_date_boxes(
    panel: DataFrame,
    anchors: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
) -> DataFrame:
    """Compute `box_plots` for each view in `anchors` on its date and one and two weeks before and after."""
    return box_plots(
        panel,
        explode_five_dates(anchors).select(*FIVE_DATE_KEY),
        measures,
        rollups=rollups,
    )


def select_box_plot_points(
    panel: DataFrame,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    rollups: bool = True,
) -> DataFrame:
    """Return the labelled data points for box plots by joining each view to the positive values on its date.

    Adds `iso_code`, `location`, the raw `value` and `value_per_million`, which is null if population is missing.
    """
    measured_views = measure(views)
    filtered = filter_by_dates(
        panel if rollups else drop_rollups(panel), measured_views.frame
    )
    values = build_positive_series(filtered, product(measures, [False])).unpivot(
        ["date", "iso_code", "location", "population"]
    )
    points = lookup(
        split_series_name(values).drop("per_million"),
        measured_views,
        ["measure_name", "date"],
    )
    value_per_million = per_million(F.col("value")).alias("value_per_million")
    return points.select(
        *views.columns, "iso_code", "location", "value", value_per_million
    )


def outlier_conditions() -> tuple[Column, Column]:
    """Return predicates for `value` being below the lower and above the upper Tukey fence, given `p25` and `p75`."""
    fence_offset = WHISKER_IQR_FACTOR * (F.col("p75") - F.col("p25"))
    lower_fence = F.col("p25") - fence_offset
    upper_fence = F.col("p75") + fence_offset
    value = F.col("value")
    return value < lower_fence - FENCE_TOLERANCE * F.abs(
        lower_fence
    ), value > upper_fence + FENCE_TOLERANCE * F.abs(upper_fence)


def histograms(
    panel: DataFrame,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    *,
    bins: int = BINS,
    unscaled: Sequence[str] = RATE_COLUMNS,
) -> DataFrame:
    """Compute a histogram of `bins` equal-width bins for each view's date and measure, omitting empty bins.

    Bins are numbered from 1. Values are per million inhabitants, except for the `unscaled` measures.
    Roll-ups are included.
    """
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_number = F.col("bin")
    bin_edges = {
        "bin_low": low + (bin_number - 1) * span / bins,
        "bin_high": low + bin_number * span / bins,
    }
    return (
        bin_counts(panel, views, measures, bins, unscaled)
        .withColumns(bin_edges)
        .drop("low", "high")
    )


def bin_counts(
    panel: DataFrame | MaterializedSeries,
    views: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    bins: int = BINS,
    unscaled: Sequence[str] = RATE_COLUMNS,
) -> DataFrame:
    """Return the count `n` per `date`, `measure_name` and `bin`, with each histogram's `low` and `high` value.

    `panel` may also be the result of `materialize_histogram_series` for the same views.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}")
    materialized = (
        panel
        if isinstance(panel, MaterializedSeries)
        else materialize_histogram_series(panel, views, measures)
    )
    keys = ["date", "series"]
    names = materialized.series.names
    scaled_cols = {
        name: per_million_with_fallback(F.col(name))
        for name in names
        if parse_measure_name(name) not in unscaled
    }
    values = WideSeries(materialized.series.frame.withColumns(scaled_cols), names)
    min_max_aggs = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in names
    )
    ranges = WideSeries(values.frame.groupBy("date").agg(*min_max_aggs), names).unpivot(
        ["date"]
    )
    ranges = ranges.select(*keys, "value.*").dropna(subset="low")
    value = F.col("value")
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_number = F.when(span == 0, 1).otherwise(
        F.least(F.floor(bins * (value - low) / span) + 1, F.lit(bins))
    )
    values_with_ranges = lookup(
        values.unpivot(["date"]),
        with_size_bound(ranges, materialized.wanted.rows),
        keys,
    )
    counts = values_with_ranges.groupBy(
        *keys, "low", "high", bin_number.cast("int").alias("bin")
    ).agg(F.count("*").alias("n"))
    return split_series_name(counts).select(
        "date", "measure_name", "low", "high", "bin", "n"
    )


def materialize_histogram_series(
    panel: DataFrame, views: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> MaterializedSeries:
    """Materialize the raw series, including roll-ups, along with the `population` used to scale histograms."""
    require_columns(panel, measures)
    return materialize_series(
        panel,
        views.withColumn("per_million", F.lit(False)),
        measures,
        with_population=True,
    )


def _summarize_dates(series: WideSeries, abs_deviation: bool = False) -> DataFrame:
    """Summarize materialized series by date, with quartiles. Only dates too large to sort in one task use sketches.

    A quantile sketch of a few thousand values is as large as the data, so counting rows first avoids a second shuffle.
    """

    def summarize_subset(df: DataFrame, max_group_size: int) -> DataFrame:
        subset = WideSeries(df, series.names)
        return summarize(
            subset,
            ["date"],
            QUARTILES,
            abs_deviation=abs_deviation,
            largest_group=max_group_size,
        )

    row_count = F.col("count")
    is_sortable = fits_in_one_task(row_count)
    date_counts = measure(
        series.frame.groupBy("date").count(),
        largest=F.max(row_count),
        sortable=F.max(F.when(is_sortable, row_count)),
    )
    max_rows = date_counts.figures.largest or 0
    max_sortable_rows = date_counts.figures.sortable or 0
    if max_sortable_rows in (0, max_rows):
        return summarize_subset(series.frame, max_rows)
    sortable_df, oversized_df = (
        filter_by_dates(series.frame, date_counts.frame.filter(condition))
        for condition in (is_sortable, ~is_sortable)
    )
    return summarize_subset(sortable_df, max_sortable_rows).unionByName(
        summarize_subset(oversized_df, max_rows)
    )


def _mask_unrequested_values(
    rows: DataFrame,
    names: Sequence[str],
    distinct_views: Measured,
    requested_name: Column,
) -> DataFrame:
    """Set each column in `names` to null on dates where no view's `requested_name` matches it."""
    if not names:
        return rows
    flag_cols = {name: f"_asked_{index}" for index, name in enumerate(names)}
    flag_aggs = (
        F.bool_or(requested_name == name).alias(flag)
        for name, flag in flag_cols.items()
    )
    # Spark builds a much smaller and faster hash table for an integer join key than for a date.
    epoch_day = F.unix_date("date").alias("_day")
    flags_by_day = with_size_bound(
        distinct_views.frame.groupBy(epoch_day).agg(*flag_aggs),
        distinct_views.rows,
        24 + 8 * len(names),
    )
    masked_cols = {
        name: F.when(F.col(flag), F.col(name)) for name, flag in flag_cols.items()
    }
    return (
        lookup(rows.select("*", epoch_day), flags_by_day, ["_day"], "left")
        .withColumns(masked_cols)
        .select(*rows.columns)
    )
