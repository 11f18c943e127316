"""Feature engineering: build one standardized feature vector per location from the panel."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.columns import FEATURE_COLUMNS
from placewise.functions.aggregates import spread
from placewise.functions.vectors import typed_literal
from placewise.operators.catalogs import get_latest_values
from placewise.operators.quantiles import WideSeries, summarize
from placewise.operators.series import filter_by_dates
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.checkpoints import checkpoint, measure
from placewise.plans.joins import lookup

log = logging.getLogger(__name__)

LOCATION_COLUMNS = ("location", "iso_code", "continent")


def z_score_column_names(features: Sequence[str]) -> list[str]:
    """Return the z-score column name for each feature."""
    return [f"z_{name}" for name in features]


def _with_z_scores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the z-score columns and `vector` using the `means` and `deviations` arrays, then drop those arrays."""
    z_score_exprs = [
        f"IF(`{name}` IS NOT NULL AND deviations[{i}] = 0, 0D, try_divide(`{name}` - means[{i}], deviations[{i}]))"
        for i, name in enumerate(features)
    ]
    columns = {
        **dict(zip(z_score_column_names(features), z_score_exprs)),
        "vector": f"array({', '.join(z_score_exprs)})",
    }
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()}).drop(
        "means", "deviations"
    )


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Both are None for an all-null feature."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the z-score columns (0 for a constant feature) and assemble them into the `vector` array."""
        means, deviations = (
            typed_literal(values, "array<double>")
            for values in (self.means, self.deviations)
        )
        return _with_z_scores(
            df.withColumns({"means": means, "deviations": deviations}), self.features
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the scaling parameters to a DataFrame that can be saved with a model."""
        rows = zip(
            range(len(self.features)), self.features, self.means, self.deviations
        )
        return create_small_dataframe(
            spark, rows, "position int, feature string, mean double, deviation double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        """Load the scaling parameters from a DataFrame produced by `to_table`."""
        _, features, means, deviations = zip(*sorted(df.collect()))
        return cls(features, means, deviations)


@dataclass(frozen=True)
class FeatureTable:
    """Checkpointed `points` (raw features, z-scores and `vector`) with their row count and scaling parameters."""

    points: DataFrame
    count: int
    scaling: Scaling

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in `vector` order."""
        return self.scaling.features


def get_available_features(
    panel: DataFrame, requested: Sequence[str]
) -> tuple[str, ...]:
    """Return the requested features present in the panel. Warn about missing ones and raise if all are missing."""
    columns = set(panel.columns)
    available = tuple(dict.fromkeys(name for name in requested if name in columns))
    if not available:
        raise ValueError(
            f"The panel has none of the requested features: {list(requested)}"
        )
    if missing := [name for name in requested if name not in columns]:
        log.warning("Skipping features that the panel lacks: %s", ", ".join(missing))
    return available


def prepare_features(
    panel: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    *,
    date: datetime.date | None = None,
    impute: bool = False,
    assignment: DataFrame | None = None,
    keep: Sequence[str] = LOCATION_COLUMNS[1:],
) -> FeatureTable:
    """Build the standardized input points for clustering, retaining `location` and the `keep` columns.

    Each point is a location with the latest value of each feature or, if `date` is set, a row from that date.
    Rollup rows are included. Points with null features are dropped, or median-imputed if `impute` is set. If
    `assignment` is given, only its locations are retained, each with its `cluster`, and scaling is fitted on them.
    """
    features = get_available_features(panel, features)
    if date is None:
        locations = get_latest_values(panel, [*keep, *features])
    else:
        locations = filter_by_dates(panel, [date]).select("location", *keep, *features)
    if assignment is not None:
        # Latest values have one row per location, so the join key can only be skewed when filtering by date.
        locations = (
            locations.join(assignment, "location")
            if date is None
            else lookup(locations, assignment, ["location"])
        )
    return standardize(locations, features, impute=impute)


def standardize(
    df: DataFrame, features: Sequence[str], *, impute: bool = False
) -> FeatureTable:
    """Drop or impute rows with null features, checkpoint the result and z-score it using its own statistics."""
    points = (
        impute_medians(df, features) if impute else df.dropna(subset=list(features))
    )
    measured = measure(
        points,
        means=F.array(*map(F.avg, features)),
        deviations=F.array(*map(spread, features)),
    )
    log.info("Kept %d places with features %s", measured.rows, ", ".join(features))
    scaling = Scaling(
        tuple(features),
        tuple(measured.figures.means),
        tuple(measured.figures.deviations),
    )
    return FeatureTable(scaling.apply(measured.frame), measured.rows, scaling)


def impute_medians(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill nulls with each feature's exact median and count them in `n_filled`. All-null features stay null."""
    measured = measure(points)
    summary = summarize(
        WideSeries(measured.frame, features),
        [],
        {"median": 0.5},
        largest_group=measured.rows,
    )
    medians = dict(summary.select("series", "median").collect())
    with_null_counts = measured.frame.withColumn(
        "n_filled", _count_nulls(list(medians))
    )
    return with_null_counts.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, median in medians.items()}
    )


def prepare_features_by_date(
    panel: DataFrame,
    dates: DataFrame | Sequence[datetime.date],
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Return the rows on `dates` that have no null features, z-scored within each date."""
    features = get_available_features(panel, features)
    # Checkpoint between the date filter and the null filter to avoid parsing rows from other dates.
    filtered_df = checkpoint(
        filter_by_dates(panel, dates).select("date", *LOCATION_COLUMNS, *features)
    )
    points = filtered_df.dropna(subset=list(features))
    stats_by_date = points.groupBy("date").agg(
        F.array(*map(F.avg, features)).alias("means"),
        F.array(*map(spread, features)).alias("deviations"),
    )
    return _with_z_scores(lookup(points, stats_by_date, ["date"]), features)


def compute_feature_coverage(panel: DataFrame, requested: Sequence[str]) -> DataFrame:
    """Report whether each requested feature exists and how many locations have it, lack it or lack only it."""
    available = get_available_features(panel, requested)
    valid_df = panel.filter(F.col("location").isNotNull())
    locations = valid_df.groupBy("location").agg(
        *(F.max(name).alias(name) for name in available)
    )
    null_count = F.col("_gaps")

    def build_coverage_struct(name: str) -> Column:
        n_present = n_missing = n_only_missing = F.lit(None).cast("bigint")
        if name in available:
            is_null = F.col(name).isNull()
            n_present = F.count(name)
            n_missing = F.count_if(is_null)
            n_only_missing = F.count_if(is_null & (null_count == 1))
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(name in available).alias("is_present"),
            n_present.alias("n_having"),
            n_missing.alias("n_lacking"),
            n_only_missing.alias("n_only_gap"),
            F.count_if(null_count == 0).alias("n_complete"),
        )

    report = F.array(*map(build_coverage_struct, dict.fromkeys(requested))).alias(
        "report"
    )
    return (
        locations.withColumn("_gaps", _count_nulls(available))
        .agg(report)
        .select(F.inline("report"))
    )


def _count_nulls(column_names: Sequence[str]) -> Column:
    return reduce(
        add, (F.col(name).isNull().cast("int") for name in column_names), F.lit(0)
    )
