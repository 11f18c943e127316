"""Running aggregates over a typed panel stream.

Spark keeps a small amount of state per location or date. Each micro-batch appends only the locations it changed.
There are few dates, so the per-date table is rewritten in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placewise.columns import FEATURE_COLUMNS
from placewise.operators.bands import build_country_series, with_deviation_band
from placewise.operators.catalogs import get_latest_values
from placewise.sources.merges import read_latest_rows
from placewise.sources.outputs import append, store
from placewise.streaming.runner import start


def read_latest_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest row for each location from the output of `track_latest_features`."""
    return read_latest_rows(spark, output_dir, "latest_features", ["location"])


def track_latest_features(
    panel_df: DataFrame,
    output_dir: str,
    features: Sequence[str] = FEATURE_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `latest_features`: each location's latest feature values, `last_date` and `is_complete`."""
    latest_df = get_latest_values(panel_df, [*features, "date"]).withColumnRenamed(
        "date", "last_date"
    )
    latest_df = latest_df.withColumn(
        "is_complete", ~F.exists(F.array(*features), F.isnull)
    )

    # Append replayed batches too, because the streaming state only advances when the batch's rows are computed.
    def write_batch(updates_df: DataFrame, _: int) -> None:
        append(updates_df, output_dir, "latest_features")

    return start(
        latest_df, write_batch, output_dir, "latest_features", interval, "update"
    )


def track_mean_bands(
    panel_df: DataFrame,
    output_dir: str,
    measure: str = "total_cases",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `mean_bands`: the mean and deviation band of countries' per-million values for each date."""
    grouped_by_date = (
        build_country_series(panel_df, [measure], per_million=True)
        .unpivot(["date"])
        .groupBy("date")
    )
    stats_df = grouped_by_date.agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )

    def write_batch(bands_df: DataFrame, _: int) -> None:
        store(bands_df, output_dir, "mean_bands")

    return start(
        with_deviation_band(stats_df),
        write_batch,
        output_dir,
        "mean_bands",
        interval,
        "complete",
    )
