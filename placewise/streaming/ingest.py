"""Streaming ingestion of exports and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placewise.jobs.revisions import merge_deliveries
from placewise.plans.parallel import run_concurrently
from placewise.sources.csv_exports import Exports, is_archive, with_source_metadata
from placewise.sources.outputs import append
from placewise.sources.panel import cast_panel_types
from placewise.streaming.runner import (
    FILES_PER_BATCH,
    create_stream_reader,
    start,
    read_parquet_stream,
)


def ingest_exports(
    spark: SparkSession,
    path: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each incoming export's typed rows to `panel` and its malformed records to `rejected_records`.

    `path` is a landing directory for CSV files, or a `.parquet` table with one export per row. The stream
    only tracks files it has ingested itself, so `output_dir` must not contain the output of a batch load.
    """
    if is_archive(path):
        stream_df = read_parquet_stream(
            spark, path, "file_name string, csv_text string", files_per_batch
        )
        parse_exports = Exports.from_texts
    else:
        stream_df = with_source_metadata(
            create_stream_reader(spark, files_per_batch).text(path, lineSep="\n")
        )
        parse_exports = Exports.from_lines

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exports = parse_exports(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: append(
                cast_panel_types(exports.accepted()), output_dir, "panel", batch_id
            ),
            lambda: append(
                exports.rejected(), output_dir, "rejected_records", batch_id
            ),
        )

    return start(stream_df, write_batch, output_dir, "exports", interval)


def upsert_revisions(
    raw_revisions: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of string-typed revisions into the `revised_panel` table, which starts empty if new."""
    return start(
        raw_revisions,
        lambda batch_df, _: merge_deliveries(batch_df, output_dir),
        output_dir,
        "revisions",
        interval,
    )
