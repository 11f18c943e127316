"""Reliable checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import threading
import uuid
from dataclasses import dataclass, replace
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

_folder_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _folder_lock:
        current_dir = context.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.strip("./") not in current_dir
            ):
                context.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="placewise-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A DataFrame with a known upper bound on its size, so that planning need not rely on optimizer estimates."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    figures: Row | None = None

    def renamed(self, **new_names: str) -> "Measured":
        """Return a copy with columns renamed, given as `old="new"`."""
        return replace(self, frame=self.frame.withColumnsRenamed(new_names))


def measure(frame: DataFrame, **aggregates: Column) -> Measured:
    """Checkpoint `frame` and compute its row count, size in bytes and any additional global `aggregates`."""
    checkpointed = checkpoint(frame)
    stats = checkpointed.agg(
        F.expr("count(*) AS rows"),
        total_bytes(checkpointed).alias("size_in_bytes"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    ).first()
    return Measured(checkpointed, stats.rows, stats.size_in_bytes, stats)


def total_bytes(frame: DataFrame) -> Column:
    """Return the aggregate expression that `measure` uses to estimate the size of `frame` in bytes."""
    row_bytes = " + ".join(
        [
            "16L",
            *(
                _size_estimate_sql(f"`{field.name}`", field.dataType)
                for field in frame.schema
            ),
        ]
    )
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def _size_estimate_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        return _size_estimate_sql(f"to_json({value})", StringType())
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8L * coalesce(array_size({value}), 0)"
    if isinstance(data_type, ArrayType):
        return f"24 + coalesce(aggregate({value}, 0L, (n, item) -> n + {_size_estimate_sql('item', data_type.elementType)}), 0)"
    return "8"
