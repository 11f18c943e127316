"""Read input tables from a data directory.

Each table is either `<name>.parquet` (a file or a directory) or a table `<name>` written by one of the jobs.
The output directory of an ingestion job can therefore be used as the data directory for the analyses.
"""

from pyspark.sql import DataFrame, SparkSession

from placewise.columns import MONTH_COLUMN
from placewise.plans.parallel import repartition_small_scan
from placewise.sources.files import FileSystem
from placewise.sources.outputs import (
    list_current_dirs,
    exists,
    load,
    write_partitioned_by_month,
)
from placewise.sources.panel import cast_panel_types

_MONTHLY_PANEL_TABLE = "panel_by_month"


def table_path(data_dir: str, name: str) -> str:
    """Return the plain Parquet path of the named table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without casting its columns."""
    return _read_parquet(spark, data_dir, name).drop(MONTH_COLUMN)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed panel. With column pruning, Spark reads and parses only the columns a job uses."""
    return cast_panel_types(read_table(spark, data_dir, "panel"))


def read_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed panel for jobs that parse many columns, repartitioning small inputs to use all cores."""
    return cast_panel_types(
        repartition_small_scan(read_table(spark, data_dir, "panel"))
    )


def read_panel_for_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed panel so that `filter_by_dates` can prune month partitions where possible.

    Pruning requires a panel partitioned by month, as export ingestion writes it, or an up-to-date partitioned copy.
    """
    copy_dirs = list_current_dirs(spark, data_dir, _MONTHLY_PANEL_TABLE)
    has_current_copy = copy_dirs and copy_dirs[0].endswith(
        f"-{_get_panel_fingerprint(spark, data_dir)}"
    )
    return cast_panel_types(
        _read_parquet(
            spark, data_dir, _MONTHLY_PANEL_TABLE if has_current_copy else "panel"
        )
    )


def write_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed, month-partitioned copy of the panel to `data_dir`. It is used until the panel's files change."""
    return write_partitioned_by_month(
        read_panel(spark, data_dir),
        data_dir,
        _MONTHLY_PANEL_TABLE,
        _get_panel_fingerprint(spark, data_dir),
    )


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed corrections and late-arriving reports, with `revision_id` and `received_at`."""
    return cast_panel_types(read_table(spark, data_dir, "panel_revisions"))


def read_study_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dates on which locations are compared, as column `date`."""
    return read_table(spark, data_dir, "study_dates").selectExpr("study_date AS date")


def _read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if exists(spark, data_dir, name):
        return load(spark, data_dir, name, keep_month=True)
    return spark.read.parquet(table_path(data_dir, name))


def _get_panel_fingerprint(spark: SparkSession, data_dir: str) -> str:
    panel_path = (
        f"{data_dir}/panel"
        if exists(spark, data_dir, "panel")
        else table_path(data_dir, "panel")
    )
    return FileSystem(spark, panel_path).stamp(panel_path)
