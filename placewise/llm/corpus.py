"""Shared helpers for corpus operators: selecting ids and texts, sampling training data, and batching texts."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.plans.checkpoints import new_scratch_dir
from placewise.plans.joins import lookup

# A task's intermediate arrays use a few dozen times as much memory as the text batch being processed.
BATCH_BYTES = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    At Spark's default of 64 MB, copies of a single batch use several times that much off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `use_small_arrow_batches` to jobs run inside the block, and restore the session config on exit."""
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    use_small_arrow_batches(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null `doc_id`, which other rows cannot reference."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def row_as_struct(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """Pack the input columns into a `row` struct to avoid name collisions with an operator's temporary columns."""
    names = df.drop(*exclude).columns
    return F.struct(*(F.col(f"`{name.replace('`', '``')}`") for name in names)).alias(
        "row"
    )


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    For token ids, this takes a fraction of the space of a checkpoint. Row groups are kept small because readers
    decode thousands of rows from a group at a time, regardless of row size.
    """
    path = new_scratch_dir(df.sparkSession, purpose)
    write_options = {
        "parquet.block.size": 4 * BATCH_BYTES,
        "parquet.page.size.row.check.max": 100,
    }
    df.write.options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows where the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def stratified_sample(df: DataFrame, label_col: str, rows_per_class: int) -> DataFrame:
    """Sample about `rows_per_class` rows for each non-null label by hashing `doc_id`.

    Smaller classes are kept in full. The added `class_rows` column holds the class's row count before sampling.
    """
    class_counts = df.groupBy(label_col).agg(F.count("*").alias("class_rows"))
    return lookup(df, class_counts, [label_col]).filter(
        F.pmod(F.xxhash64("doc_id"), "class_rows") < rows_per_class
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into consecutive slices of about `max_bytes`. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Spark's batches, which are sized by row count, by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return a text column's values as raw UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()
