"""Test that streaming jobs produce the same table regardless of micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from placewise import cli
from placewise.jobs.revisions import get_revised_panel_table
from placewise.sources import outputs
from placewise.sources.outputs import load
from placewise.sources.tables import VersionedTable
from placewise.streaming.ingest import ingest_exports
from tests.building import append_parquet_file, make_revision
from tests.comparing import collect_sorted_rows

SOURCE_TABLES = {
    "stream_csv_ingest": "panel_files",
    "stream_revision_upsert": "panel_revisions",
    "stream_latest_features": "panel",
    "stream_mean_bands": "panel",
    "stream_cluster_assignment": "panel_revisions",
    "stream_distribution_requests": "view_requests",
}


def test_csv_files_are_ingested_exactly_once(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("iso_code,total_cases\nA,1\nB,2,surplus\n")
    (input_dir / "b.csv").write_text("total_cases,iso_code\n3,C\n")
    first_run = ingest_exports(spark, str(input_dir), out, files_per_batch=1)
    first_run.awaitTermination()
    assert first_run.lastProgress.batchId == 1
    (input_dir / "c.csv").write_text("iso_code\nD\n")
    cli.main(["watch-exports", "--exports", str(input_dir), "--out", out])
    loaded_rows = collect_sorted_rows(
        load(spark, out, "panel"), "file_name", "iso_code", "total_cases"
    )
    assert loaded_rows == [("a.csv", "A", 1), ("b.csv", "C", 3), ("c.csv", "D", None)]
    assert collect_sorted_rows(load(spark, out, "rejected_records")) == [
        ("a.csv", "surplus cells", "B,2,surplus")
    ]


def test_late_arriving_older_revision_does_not_overwrite_newer_one(
    spark, tmp_path, out
):
    for revision in (
        make_revision(1, "2024-05-01", "A", "2021-03-07"),
        make_revision(2, "2021-04-01", "A", "2021-03-07"),
    ):
        append_parquet_file(tmp_path, "panel_revisions", [revision])
        cli.main(
            [
                "watch-revisions",
                "--revisions",
                str(tmp_path / "panel_revisions.parquet"),
                "--out",
                out,
            ]
        )
    assert collect_sorted_rows(
        get_revised_panel_table(spark, out).read(), "revision_id"
    ) == [(1,)]
