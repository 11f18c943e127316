"""Streaming jobs that process all available input in a data directory and return their output table.

Rerunning a job with the same `out` processes only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.clustering import store_group_model
from placewise.jobs.revisions import get_revised_panel_table
from placewise.operators.features import prepare_features
from placewise.operators.groups import deduplicate_assignments
from placewise.plans.checkpoints import new_scratch_dir
from placewise.sources.datasets import read_table, read_wide_panel, table_path
from placewise.sources.outputs import exists, load
from placewise.sources.panel import cast_panel_types
from placewise.streaming import aggregates, answers, ingest
from placewise.streaming.runner import read_parquet_stream


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally ingest CSV exports, processing each file exactly once."""
    out = out or new_scratch_dir(spark, "exports")
    ingest.ingest_exports(
        spark, table_path(data_dir, "panel_files"), out
    ).awaitTermination()
    return load(spark, out, "panel")


def stream_revision_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest report per place and date, handling out-of-order and duplicate revisions."""
    out = out or new_scratch_dir(spark, "revisions")
    ingest.upsert_revisions(
        _read_input_stream(spark, data_dir, "panel_revisions"), out
    ).awaitTermination()
    return get_revised_panel_table(spark, out).read().drop("received_at")


def stream_latest_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain each place's latest clustering features, by report date rather than arrival time."""
    out = out or new_scratch_dir(spark, "features")
    aggregates.track_latest_features(
        cast_panel_types(_read_input_stream(spark, data_dir, "panel")), out
    ).awaitTermination()
    return aggregates.read_latest_features(spark, out)


def stream_mean_bands(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the daily mean and deviation band of cases per million."""
    out = out or new_scratch_dir(spark, "bands")
    aggregates.track_mean_bands(
        cast_panel_types(_read_input_stream(spark, data_dir, "panel")), out
    ).awaitTermination()
    return load(spark, out, "mean_bands")


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each incoming report to the nearest manually curated group, using centroids fixed on the first run."""
    out = out or new_scratch_dir(spark, "assignment")
    if not all(exists(spark, out, name) for name in ("model", "scaling")):
        assignments_df = deduplicate_assignments(
            read_table(spark, data_dir, "place_groups")
        )
        store_group_model(
            prepare_features(read_wide_panel(spark, data_dir), keep=()),
            assignments_df,
            out,
        )
    answers.assign_revisions(
        cast_panel_types(_read_input_stream(spark, data_dir, "panel_revisions")),
        out,
        out,
    ).awaitTermination()
    return load(spark, out, "revision_clusters")


def stream_distribution_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process users' distribution requests as they arrive, each exactly once."""
    out = out or new_scratch_dir(spark, "requests")
    request_stream = _read_input_stream(spark, data_dir, "view_requests")
    answers.answer_requests(
        request_stream, read_wide_panel(spark, data_dir), out
    ).awaitTermination()
    return load(spark, out, "distribution_answers")


def _read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name))
