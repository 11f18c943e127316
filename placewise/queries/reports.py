"""Query that builds the complete published report."""

from pyspark.sql import DataFrame, SparkSession

from placewise.jobs.presets import Presets
from placewise.jobs.report import build_report
from placewise.plans.checkpoints import new_scratch_dir
from placewise.sources.datasets import read_panel


def build_static_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each analysis in the published report as a table and return a manifest of the tables and their sizes."""
    manifest_df = build_report(
        read_panel(spark, data_dir), Presets(), out or new_scratch_dir(spark, "report")
    )
    return manifest_df.drop("error")
