"""Queries that ingest, validate and apply revisions to the panel."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.jobs import ingest, revisions
from placewise.operators.audits import find_duplicate_keys
from placewise.operators.revisions import apply_revisions, add_revision_columns
from placewise.plans.checkpoints import new_scratch_dir
from placewise.sources.csv_exports import Exports
from placewise.sources.csv_records import Records
from placewise.sources.datasets import (
    read_panel,
    read_revisions,
    read_study_dates,
    read_table,
    read_wide_panel,
    table_path,
)

REFRESH_FROM = datetime.date(2024, 1, 1)


def load_csv_exports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV exports with differing headers into one typed table, quarantining malformed records."""
    exports = Exports.open(spark, table_path(data_dir, "panel_files"))
    return ingest.ingest_exports(exports, out or new_scratch_dir(spark, "exports"))


def load_multiline_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV exports with multiline quoted fields and return each record's line number, status and fields."""
    records = Records.open(spark, table_path(data_dir, "panel_files"))
    ingest.ingest_exports(records, out or new_scratch_dir(spark, "exports"))
    return records.table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export's header and record structure to identify data that ingestion would drop."""
    return Exports.open(spark, table_path(data_dir, "panel_files")).audit()


def store_typed_panel(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cast the panel's string columns once and write the result sorted by code and date."""
    return ingest.write_panel(
        read_table(spark, data_dir, "panel"), out or new_scratch_dir(spark, "panel")
    )


def date_cross_sections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the typed panel partitioned by month, then read the study dates' reports using partition pruning."""
    out = out or new_scratch_dir(spark, "months")
    ingest.write_panel_by_month(read_wide_panel(spark, data_dir), out)
    return ingest.cross_sections(spark, out, read_study_dates(spark, data_dir))


def startup_catalogs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the panel, place directory, date list and graph from the exports, and return summary counts."""
    return ingest.bootstrap_tables(
        spark,
        table_path(data_dir, "panel_files"),
        out or new_scratch_dir(spark, "startup"),
    )


def strict_cell_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find values that lenient casting would silently discard, and report which columns pass validation."""
    return ingest.audit_cells(
        read_table(spark, data_dir, "panel"), out or new_scratch_dir(spark, "cells")
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (place, date) keys and distinguish exact duplicates from conflicting records."""
    return find_duplicate_keys(read_table(spark, data_dir, "panel"))


def merge_revisions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving reports into the stored panel; `revision_id` marks the revised rows."""
    out = out or new_scratch_dir(spark, "merge")
    revisions.create_target_if_missing(read_wide_panel(spark, data_dir), out)
    revisions.merge_deliveries(read_table(spark, data_dir, "panel_revisions"), out)
    return revisions.get_revised_panel_table(spark, out).read().drop("received_at")


def refresh_quantile_bands(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    since: datetime.date = REFRESH_FROM,
) -> DataFrame:
    """Write the bands using revisions received before `since`, then refresh only dates affected by later ones."""
    out = out or new_scratch_dir(spark, "bands")
    revisions_df = read_revisions(spark, data_dir)
    is_recent = F.to_date("received_at") >= since
    panel_df = add_revision_columns(
        read_panel(spark, data_dir).select(
            "iso_code", "date", "continent", "total_cases"
        )
    )
    baseline_df = apply_revisions(panel_df, revisions_df.filter(~is_recent))
    revisions.write_bands(baseline_df, out)
    return revisions.refresh_bands(baseline_df, revisions_df.filter(is_recent), out)
