"""Ingest raw input into typed tables and build the catalogs at startup."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.columns import ID_COLUMNS
from placewise.functions.parsing import parse_date
from placewise.operators.audits import build_cell_report, invalid_cells
from placewise.operators.catalogs import (
    build_directory,
    sort_by_code_and_date,
    summarize_dates,
)
from placewise.operators.graph import edge_count, graph_nodes
from placewise.operators.series import filter_by_dates
from placewise.plans.arrays import create_small_dataframe
from placewise.plans.parallel import run_concurrently
from placewise.sources.csv_exports import Exports
from placewise.sources.csv_records import Records
from placewise.sources.datasets import read_panel_for_dates
from placewise.sources.outputs import store, write_partitioned_by_month
from placewise.sources.panel import require_columns, cast_panel_types


def write_panel(raw_df: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Cast an all-string panel to its column types and write it to the `panel` table, sorted by code and date."""
    require_columns(raw_df, (*ID_COLUMNS, "date"))
    # Sorting first lets Spark sample the sort keys without parsing every other column as well.
    return store(
        cast_panel_types(
            sort_by_code_and_date(raw_df, parse_date("date")), strict=strict
        ),
        out,
        "panel",
    )


def write_panel_by_month(raw_df: DataFrame, out: str) -> DataFrame:
    """Cast all rows and write them to the `panel` table, partitioned by month so date queries can prune partitions."""
    return write_partitioned_by_month(cast_panel_types(raw_df), out, "panel")


def cross_sections(
    spark: SparkSession, data_dir: str, dates: DataFrame | Sequence[datetime.date]
) -> DataFrame:
    """Read all reports for exactly the given dates from the panel in `data_dir`. Dates with no data yield no rows."""
    return filter_by_dates(read_panel_for_dates(spark, data_dir), dates)


def ingest_exports(exports: Exports | Records, out: str) -> DataFrame:
    """Write the exports' typed rows to `panel`, partitioned by month, and malformed records to `rejected_records`."""
    accepted_df = exports.accepted()
    panel, _ = run_concurrently(
        accepted_df.sparkSession,
        lambda: write_panel_by_month(accepted_df, out),
        lambda: store(exports.rejected(), out, "rejected_records"),
    )
    return panel


def audit_cells(raw_df: DataFrame, out: str) -> DataFrame:
    """Write the cells that cannot be cast to `invalid_cells` and return a per-column report."""
    return build_cell_report(raw_df, store(invalid_cells(raw_df), out, "invalid_cells"))


def bootstrap_tables(
    spark: SparkSession, exports_path: str, out: str, multiline: bool = False
) -> DataFrame:
    """Ingest CSV exports and build the tables that downstream analyses need. Returns a one-row summary.

    Writes `panel`, `rejected_records`, `directory`, `dates` and `graph_nodes`, from which all edges can be derived.
    With `multiline`, quoted cells may contain line breaks.
    """
    panel = ingest_exports(
        (Records if multiline else Exports).open(spark, exports_path), out
    )

    def write_directory() -> tuple:
        first_entry = F.min(F.struct("iso_code", "location"))
        directory_df = store(build_directory(panel), out, "directory")
        return directory_df.agg(
            F.count("*"), first_entry["iso_code"], first_entry["location"]
        ).first()

    def write_dates() -> tuple:
        dates_df = store(summarize_dates(panel).orderBy("date"), out, "dates")
        return dates_df.agg(F.count("*"), F.min("date"), F.max("date")).first()

    def write_graph_nodes() -> tuple:
        nodes_df = store(graph_nodes(panel), out, "graph_nodes")
        return nodes_df.count(), edge_count(nodes_df)

    n_rows, code_stats, date_stats, graph_stats = run_concurrently(
        spark, panel.count, write_directory, write_dates, write_graph_nodes
    )
    return create_small_dataframe(
        spark,
        [(n_rows, *code_stats, *date_stats, *graph_stats)],
        "n_rows bigint, n_codes bigint, first_code string, first_name string, "
        "n_dates bigint, first_date date, last_date date, n_nodes bigint, n_edges bigint",
    )
