"""Read and write job output tables as plain Parquet directories that any reader can open.

    <out>/<name>/edition=<number>/                 a table that each run rewrites in full
    <out>/<name>/batch=<number>/edition=<number>/  a table that is appended to in batches

Every write creates a new version (`edition`), and the latest one with Spark's `_SUCCESS` marker is current. A failed
job therefore cannot corrupt a table, and a job can read the table it replaces. Nothing is overwritten or deleted;
`list_stale_dirs` lists what a retention job may remove. Each table supports one writer at a time.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.columns import ID_RANGE_COLUMN, MONTH_COLUMN
from placewise.sources.files import FileSystem

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def store(
    frame: DataFrame,
    out: str,
    name: str,
    *,
    partition_by: str | None = None,
    tag: str = "",
    options: Mapping[str, str | int] | None = None,
) -> DataFrame:
    """Write `frame` as the next version of table `name`, and read it back.

    `tag` is added as a suffix to the directory name. `options` are passed to the Parquet writer.
    """
    spark, path = frame.sparkSession, f"{out}/{name}"
    version_dir = f"{path}/edition={_next_dir_number(spark, path, 'edition'):06d}{tag and '-'}{tag}"
    _write(frame, version_dir, partition_by, options or {})
    return (
        spark.read.schema(frame.schema)
        .parquet(version_dir)
        .drop(*filter(None, [partition_by]))
    )


def write_partitioned_by_month(
    frame: DataFrame, out: str, name: str, tag: str = ""
) -> DataFrame:
    """Store `frame` partitioned by month and sorted by `date`. Null dates get their own partition."""
    monthly_df = frame.withColumn(MONTH_COLUMN, F.trunc("date", "month")).hint(
        "rebalance", MONTH_COLUMN
    )
    return store(
        monthly_df.sortWithinPartitions(MONTH_COLUMN, "date"),
        out,
        name,
        partition_by=MONTH_COLUMN,
        tag=tag,
    )


def append(
    frame: DataFrame,
    out: str,
    name: str,
    batch: int | None = None,
    partition_by: str | None = None,
) -> None:
    """Append `frame` to table `name` as `batch` (by default the next one), unless that batch is already committed."""
    spark, path = frame.sparkSession, f"{out}/{name}"
    batch_dir = (
        f"batch={_next_dir_number(spark, path, 'batch') if batch is None else batch}"
    )
    if FileSystem(spark, path).matches(f"{path}/edition=*"):
        raise ValueError(f"{path} is written whole, so no batch can be added to it")
    if not exists(spark, path, batch_dir):
        store(frame, path, batch_dir, partition_by=partition_by)


def load(
    spark: SparkSession, out: str, name: str, keep_month: bool = False
) -> DataFrame:
    """Read a snapshot of table `name`, unaffected by later writes.

    `keep_month` keeps the month column so that `filter_by_dates` can prune partitions.
    """
    df = load_with_partition_columns(spark, out, name).drop(
        ID_RANGE_COLUMN, *([] if keep_month else [MONTH_COLUMN])
    )
    return (
        df.drop("batch", "edition") if df.columns[-2:] == ["batch", "edition"] else df
    )


def load_with_partition_columns(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read like `load`, but keep the partition columns. Filtering on them enables partition pruning."""
    if not (current_dirs := list_current_dirs(spark, out, name)):
        raise FileNotFoundError(f"No result has been written at {out}/{name}")
    is_full_write = current_dirs[0].startswith(f"{out}/{name}/edition=")
    return spark.read.option(
        "basePath", current_dirs[0] if is_full_write else f"{out}/{name}"
    ).parquet(*current_dirs)


def exists(spark: SparkSession, out: str, name: str) -> bool:
    """Return whether table `name` has any committed write."""
    return bool(list_current_dirs(spark, out, name))


def list_current_dirs(spark: SparkSession, out: str, name: str) -> list[str]:
    """List the directory of the latest committed version of the table, or of each of its batches."""
    committed_dirs = sorted(
        _list_versions(spark, f"{out}/{name}", "/_SUCCESS"), key=_parse_dir_number
    )
    return sorted(
        {folder.rpartition("/")[0]: folder for folder in committed_dirs}.values()
    )


def list_stale_dirs(spark: SparkSession, out: str, name: str) -> list[str]:
    """List superseded and uncommitted versions. They are safe to delete once no job is using the table."""
    return sorted(
        set(_list_versions(spark, f"{out}/{name}"))
        - set(list_current_dirs(spark, out, name))
    )


def _list_versions(
    spark: SparkSession, path: str, marker_suffix: str = ""
) -> list[str]:
    fs, version_dirs = FileSystem(spark, path), []
    for levels in (["edition=*"], ["batch=*", "edition=*"]):
        for match in fs.matches("/".join([path, *levels]) + marker_suffix):
            version_dirs.append(
                "/".join(
                    [
                        path,
                        *match.removesuffix(marker_suffix).split("/")[-len(levels) :],
                    ]
                )
            )
    return version_dirs


def _parse_dir_number(folder: str) -> int:
    return int(re.match(r"\d+", folder.rpartition("=")[2])[0])


def _next_dir_number(spark: SparkSession, path: str, prefix: str) -> int:
    existing_dirs = [
        name
        for name in FileSystem(spark, path).list(path)
        if name.startswith(("edition=", "batch="))
    ]
    if not all(name.startswith(prefix) for name in existing_dirs):
        raise ValueError(f"{path} cannot be written both whole and batch by batch")
    return max(map(_parse_dir_number, existing_dirs), default=0) + 1


def _write(
    frame: DataFrame,
    folder: str,
    partition_by: str | None,
    options: Mapping[str, str | int],
) -> None:
    if partition_by is None:
        frame.write.options(**options).parquet(folder)
    else:
        # Spark writes no partitions for an empty DataFrame, so write an empty file to keep the schema readable.
        frame.drop(partition_by).limit(0).write.parquet(
            f"{folder}/{partition_by}={_NULL_PARTITION}"
        )
        frame.write.options(**options).parquet(
            folder, mode="append", partitionBy=partition_by
        )
