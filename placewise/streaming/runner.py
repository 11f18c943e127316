"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

FILES_PER_BATCH = 10_000


def create_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a stream reader that limits the files per micro-batch and does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at `path`, inferring the schema from existing files if `schema` is omitted."""
    parent_dir, _, basename = str(path).rstrip("/").rpartition("/")
    reader = create_stream_reader(spark, files_per_batch).schema(
        schema or spark.read.parquet(path).schema
    )
    # The file source requires a directory unless the path is a glob, which can also match a single file.
    return reader.parquet(f"{parent_dir or '.'}/{{{basename}}}")


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    checkpoint_name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` every `interval` (e.g. `5 minutes`), or process available data and stop if omitted."""
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/progress/{checkpoint_name}"
    ).start()
