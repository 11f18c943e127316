import pytest

from placewise.jobs import revisions
from placewise.operators.revisions import add_revision_columns
from placewise.plans import joins
from placewise.queries import loading
from placewise.sources.outputs import load
from placewise.sources.panel import cast_panel_types
from placewise.sources.tables import VersionedTable
from tests.building import (
    create_data_folder,
    day,
    make_panel,
    make_report,
    make_revision,
    table,
)
from tests.comparing import collect_sorted_rows

MARCH = "2021-03-07"
APRIL = "2021-04-04"
MAY = "2021-05-02"
PANEL = [
    make_report("A", MARCH, total_cases=1, new_cases=1),
    make_report("A", MARCH, total_cases=2),
    make_report("B", MARCH, total_cases=3),
    make_report("A", APRIL, total_cases=4),
    make_report("A", MAY, total_cases=5),
    make_report(None, None, total_cases=6),
]
REVISIONS = [
    make_revision(9, "2021-06-01T10:00", "A", MARCH, total_cases=10),
    make_revision(2, "2021-06-02T10:00", "A", f" {MARCH}", total_cases=20),
    make_revision(3, "2021-06-02T10:00", "A", MARCH, total_cases=30),
    make_revision(4, "2021-06-02T10:00", "C", MARCH, total_cases=40),
    make_revision(5, "2021-06-02T10:00", None, MARCH),
    make_revision(6, "2021-06-02T10:00", "A", "2021-02-30"),
]
EXPECTED_MERGED_ROWS = [
    (3, None, None),
    (4, None, None),
    (5, None, None),
    (6, None, None),
    (30, None, 3),
    (40, None, 4),
]


def test_merge_replaces_whole_rows_with_latest_revision_and_is_idempotent(
    spark, tmp_path, out
):
    data_dir = create_data_folder(tmp_path, panel=PANEL, panel_revisions=REVISIONS * 2)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                loading.merge_revisions(spark, data_dir, out),
                "total_cases",
                "new_cases",
                "revision_id",
            )
            == EXPECTED_MERGED_ROWS
        )
        assert collect_sorted_rows(
            load(spark, out, "rejected_revisions"), "revision_id", "date", "reason"
        ) == [
            (5, MARCH, "missing code"),
            (6, "2021-02-30", "missing or invalid date"),
        ]


def test_failed_merge_leaves_table_unchanged_and_retry_rewrites_only_affected_months(
    spark, out, monkeypatch
):
    revisions.create_target_if_missing(make_panel(spark, PANEL), out)
    target = revisions.get_revised_panel_table(spark, out)
    revisions_df = table(spark, "panel_revisions", REVISIONS)
    original_rows = collect_sorted_rows(target.read())
    original_dirs = set(target.folders())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "_commit", lambda *_, **__: 1 / 0)
        revisions.merge_deliveries(revisions_df, out)
    assert collect_sorted_rows(target.read()) == original_rows

    revisions.merge_deliveries(revisions_df, out)
    assert (
        collect_sorted_rows(target.read(), "total_cases", "new_cases", "revision_id")
        == EXPECTED_MERGED_ROWS
    )
    assert [
        partition_dir.rpartition("=")[2]
        for partition_dir in original_dirs - set(target.folders())
    ] == ["2021-03-01"]


def test_revisions_too_large_to_broadcast_merge_atomically_without_shuffling_panel(
    spark, out, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(
        joins, "salted_join", lambda *_: pytest.fail("The panel was shuffled.")
    )
    revisions.create_target_if_missing(make_panel(spark, PANEL), out)
    target = revisions.get_revised_panel_table(spark, out)
    may_revision = make_revision(7, "2021-06-03T10:00", "A", MAY, total_cases=50)
    original_rows = collect_sorted_rows(target.read())
    snapshots = []
    original_write = VersionedTable._write
    monkeypatch.setattr(
        VersionedTable,
        "_write",
        lambda *args: snapshots.append(collect_sorted_rows(target.read()))
        or original_write(*args),
    )

    revisions.merge_deliveries(
        table(spark, "panel_revisions", [*REVISIONS, may_revision]), out
    )

    assert snapshots == [original_rows, original_rows] and target.version().number == 2
    expected = [*(row for row in EXPECTED_MERGED_ROWS if row[0] != 5), (50, None, 7)]
    assert (
        collect_sorted_rows(target.read(), "total_cases", "new_cases", "revision_id")
        == expected
    )


def test_refresh_recomputes_affected_dates_and_removes_empty_ones(spark, out):
    panel_df = add_revision_columns(make_panel(spark, PANEL))
    changes_df = cast_panel_types(
        table(
            spark,
            "panel_revisions",
            [*REVISIONS, make_revision(7, "2021-06-03T10:00", "A", APRIL)],
        )
    )
    revisions.write_bands(panel_df, out)
    # Exclude May from the refresh input to verify that its row is carried over rather than recomputed.
    without_may_df = panel_df.filter(f"date < '{MAY}'")
    for _ in range(2):
        bands_df = revisions.refresh_bands(without_may_df, changes_df, out)
        assert collect_sorted_rows(bands_df, "date", "n", "median", "refreshed") == [
            (day(MARCH), 3, 30, True),
            (day(MAY), 1, 5, False),
        ]
