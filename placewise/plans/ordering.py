"""Distributed row numbering that avoids processing a whole table or large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.vectors import typed_literal
from placewise.plans.checkpoints import checkpoint
from placewise.plans.joins import lookup

MAX_WINDOW_ROWS = 100_000


def add_row_number(
    frame: DataFrame, name: str, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Checkpoint `frame` and add zero-based row number `name`, ordered by `order`; also return the row count.

    Rows are range-partitioned and numbered within each partition, then offset by the total size of the
    preceding partitions. Only one summary row per partition is collected to the driver.
    """
    numbered_df = checkpoint(
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_partition": F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    offsets, row_count = [], 0
    for partition_id, partition_size, first_id in sorted(
        numbered_df.groupBy("_partition").agg(F.count("*"), F.min(name)).collect()
    ):
        offsets += [row_count - first_id] * (partition_id + 1 - len(offsets))
        row_count += partition_size
    offset = typed_literal(offsets, "array<bigint>")[F.col("_partition")]
    return (
        numbered_df.withColumn(name, F.col(name) + offset).drop("_partition"),
        row_count,
    )


def add_group_row_number(
    frame: DataFrame, name: str, group: str, order: Sequence[str], max_rows: int
) -> DataFrame:
    """Add zero-based row number `name` within each `group`, ordered by `order`. `group` must not be null.

    `max_rows` must be a guaranteed upper bound. A window function is used if it is at most `MAX_WINDOW_ROWS`.
    """
    if max_rows <= MAX_WINDOW_ROWS:
        row_number = F.row_number().over(Window.partitionBy(group).orderBy(*order)) - 1
        return frame.withColumn(name, row_number.cast("bigint"))
    numbered_df, _ = add_row_number(frame, name, [group, *order])
    group_offsets_df = numbered_df.groupBy(group).agg(F.min(name).alias("_start"))
    renumbered_df = lookup(numbered_df, group_offsets_df, [group]).withColumn(
        name, F.col(name) - F.col("_start")
    )
    return renumbered_df.select(*frame.columns, name)
