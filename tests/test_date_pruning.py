"""Test that single-day analyses read only the requested dates and scan them once."""

import pytest

from placewise import cli
from placewise.jobs.ingest import cross_sections
from placewise.jobs.maps import read_daily_map
from placewise.operators import distributions
from placewise.operators.series import build_map_points, filter_by_dates
from placewise.plans.arrays import create_small_dataframe
from placewise.queries import loading, statistics
from placewise.sources.datasets import (
    read_panel,
    read_panel_for_dates,
    read_study_dates,
    write_monthly_panel,
)
from placewise.sources.outputs import load
from tests.building import (
    create_dirty_data_folder,
    create_data_folder,
    day,
    append_parquet_file,
    make_report,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
)


def corrupt_month_file(folder, pattern):
    """Corrupt the file in a month partition that should be pruned, so that any read of it fails."""
    [parquet_file] = folder.glob(pattern)
    parquet_file.write_text("not Parquet")


def test_monthly_panel_prunes_partitions_and_returns_same_rows(spark, tmp_path):
    folder = create_dirty_data_folder(tmp_path)
    cli.main(["by-month", "--data", folder])
    corrupt_month_file(tmp_path, "panel_by_month/*/*=9999-12-01/*.parquet")

    plan = get_query_plan(
        filter_by_dates(
            read_panel_for_dates(spark, folder), read_study_dates(spark, folder)
        )
    )

    assert (
        "IN (2021-03-01,2022-01-01,2024-06-01)]" in plan
        and "PushedFilters: [In(date" in plan
    )
    for name in ("map_snapshots", "box_whiskers", "distribution_histograms"):
        assert_matches_sql(getattr(statistics, name)(spark, folder), name, folder)


def test_stale_monthly_panel_is_ignored(spark, tmp_path):
    folder = create_data_folder(tmp_path, panel=[make_report("A", "2021-03-07")])
    assert write_monthly_panel(spark, folder).count() == 1
    append_parquet_file(tmp_path, "panel", [make_report("B", "2021-03-07")])
    assert read_panel_for_dates(spark, folder).count() == 2


@pytest.mark.parametrize(
    "operator",
    [distributions.describe, distributions.box_plots, distributions.histograms],
)
def test_panel_is_scanned_once(spark, operator):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        return batches

    df = spark.range(1, 9, numPartitions=1).selectExpr(
        "DATE '2021-03-07' AS date", "double(id) AS new_cases"
    )
    views = distributions.build_views(
        create_small_dataframe(spark, [(day("2021-03-07"),)], "date date"),
        ["new_cases"],
        [False],
    )
    assert operator(
        df.mapInArrow(count_scans, df.schema), views, ["new_cases"]
    ).collect()
    assert scans.value == 1


def test_daily_map_reads_only_its_month_partition(spark, tmp_path, out):
    panel = [
        make_report("A", "2021-03-09", total_cases=0, total_deaths=-1, population=1e7),
        make_report("B", "2021-04-09"),
    ]
    cli.main(
        [
            "map",
            "2021-03-09",
            "--data",
            create_data_folder(tmp_path, panel=panel),
            "--out",
            out,
        ]
    )
    corrupt_month_file(tmp_path, "out/maps/*/*=2021-04-01/*.parquet")

    absolute_df = read_daily_map(spark, out, day("2021-03-09"))

    assert_same_rows(absolute_df, [("A", "A", 0, None)])
    assert_same_rows(
        read_daily_map(spark, out, day("2021-03-09"), per_million=True),
        [("A", "A", 0, -0.105360515658)],
    )
    assert (
        read_daily_map(spark, out, day("2021-03-10")).isEmpty()
        and read_daily_map(spark, out, day("2020-01-01")).isEmpty()
    )


def test_rerun_overwrites_all_partitions_and_daily_reads_are_pruned(
    spark, tmp_path, out
):
    loading.date_cross_sections(
        spark,
        create_data_folder(tmp_path / "old", panel=[make_report("S", "2020-01-05")]),
        out,
    )
    panel = [
        make_report("A", "2021-03-07"),
        make_report("A", "2021-03-07"),
        make_report("B", "2021-04-04"),
        make_report("C", None),
    ]
    loading.date_cross_sections(
        spark, create_data_folder(tmp_path / "new", panel=panel), out
    )
    assert collect_sorted_rows(read_panel(spark, out), "iso_code") == [
        ("A",),
        ("A",),
        ("B",),
        ("C",),
    ]
    corrupt_month_file(tmp_path, "out/panel/*/*=2021-04-01/*.parquet")

    cli.main(
        ["days", "2020-01-05", "2021-03-07", "2021-03-08", "--data", out, "--out", out]
    )

    assert collect_sorted_rows(load(spark, out, "cross_sections"), "iso_code") == [
        ("A",),
        ("A",),
    ]
    assert (
        build_map_points(
            read_panel_for_dates(spark, out), [day("2021-03-07")], [True]
        ).count()
        == 2
    )


def test_loaded_exports_support_partition_pruning_by_default(spark, tmp_path, out):
    export = {
        "file_name": "a.csv",
        "csv_text": "iso_code,date\nA,2021-03-07\nB,2021-04-04\n",
    }
    loading.load_csv_exports(
        spark, create_data_folder(tmp_path, panel_files=[export]), out
    )
    single_day_df = cross_sections(spark, out, [day("2021-03-07")])
    assert (
        "2021-03-01"
        in get_query_plan(single_day_df)
        .partition("PartitionFilters")[2]
        .splitlines()[0]
    )
    assert collect_sorted_rows(single_day_df, "iso_code") == [("A",)]
