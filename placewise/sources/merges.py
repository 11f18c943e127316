"""Keyed output tables that are appended to in batches. Batches are idempotent, so they are safe to replay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placewise.columns import ID_RANGE_COLUMN
from placewise.plans.checkpoints import measure
from placewise.sources.outputs import append, exists, load_with_partition_columns


def append_new_keys(df: DataFrame, output_dir: str, name: str, key: str) -> None:
    """Append the rows of `df` whose `key` is not yet in table `name`. `key` must be an integer and unique in `df`.

    The table itself is the deduplication state, so duplicates are detected however late they arrive. It is
    partitioned by key range, and only ranges present in `df` are read: one late id adds one partition to the scan.
    """
    # Ranges start at a million ids and each is 3% wider than the last, so even sparse ids create few partitions.
    df = df.withColumn(
        ID_RANGE_COLUMN,
        F.expr(f"int(signum(`{key}`) * 32 * log1p(abs(double(`{key}`)) / 32e6))"),
    )
    if exists(df.sparkSession, output_dir, name):
        incoming = measure(df, ranges=F.collect_set(ID_RANGE_COLUMN))
        if not incoming.rows:
            return
        existing_df = load_with_partition_columns(
            df.sparkSession, output_dir, name
        ).filter(F.col(ID_RANGE_COLUMN).isin(incoming.figures.ranges))
        df = incoming.frame.join(existing_df, key, "left_anti").select(*df.columns)
    append(
        df.hint("rebalance", ID_RANGE_COLUMN),
        output_dir,
        name,
        partition_by=ID_RANGE_COLUMN,
    )


def read_latest_rows(
    spark: SparkSession, output_dir: str, name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key from a table where every batch appends the rows it changed."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("batch"))
    )
    return (
        load_with_partition_columns(spark, output_dir, name)
        .withColumn("_age", recency_rank)
        .filter("_age = 1")
        .drop("_age", "batch", "edition")
    )
