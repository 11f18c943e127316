"""Tests for batch job outputs and for job behaviour on interruption or rerun."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placewise import cli
from placewise.jobs import ingest
from placewise.operators.features import prepare_features
from placewise.queries import loading, statistics
from placewise.sources.outputs import list_current_dirs, exists, load
from tests.building import (
    make_blobs,
    create_data_folder,
    make_feature_reports,
    make_report,
    table,
)
from tests.comparing import collect_sorted_rows

VECTORS, _ = make_blobs([12, 8, 6], spread=0.1)
REPORTS = make_feature_reports(VECTORS)


@pytest.mark.parametrize(
    "query, name",
    [
        (loading.store_typed_panel, "panel"),
        (statistics.place_series_export, "place_series"),
    ],
)
def test_output_files_are_sorted_and_overwritten_on_rerun(
    spark, sample_data, out, settings, query, name
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        query(spark, sample_data, out).count() == query(spark, sample_data, out).count()
    )
    (output_dir,) = list_current_dirs(spark, out, name)
    files = sorted(Path(output_dir).glob("*.parquet"))
    rows = [
        row
        for file in files
        for row in pq.read_table(file, columns=["iso_code", "date"]).to_pylist()
    ]
    sort_keys = [[(value is None, value) for value in row.values()] for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)


def test_invalid_cells_are_quarantined_with_row_key_and_column(spark, out):
    # Synthetic row with malformed cells.
    ingest.audit_cells(
        table(
            spark,
            "panel",
            [make_report("A", "2021-02-30", new_cases="<5", total_cases=" 7")],
        ),
        out,
    )
    assert collect_sorted_rows(load(spark, out, "invalid_cells")) == [
        ("A", "2021-02-30", "date", "2021-02-30"),
        ("A", "2021-02-30", "new_cases", "<5"),
    ]


def test_startup_ingests_csv_directory_for_downstream_queries(spark, tmp_path, out):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    header = "iso_code,continent,location,date,human_development_index,total_cases"
    (exports_dir / "a.csv").write_text(
        f"{header}\nB,North,Bravo,2021-03-07,0.9,10\nA,North,Alpha,2021-03-07,0.89,30\n"
    )
    (exports_dir / "b.csv").write_text(
        f'{header}\nC,South,Charlie,2021-03-14,0.5,\nD,"cut off\n'
    )
    for _ in range(2):
        cli.main(["startup", "--exports", str(exports_dir), "--out", out])
    assert collect_sorted_rows(load(spark, out, "directory")) == [
        ("A", "Alpha", 0),
        ("B", "Bravo", 1),
        ("C", "Charlie", 2),
    ]
    assert collect_sorted_rows(load(spark, out, "dates"), "n_rows") == [(1,), (2,)]
    assert collect_sorted_rows(load(spark, out, "graph_nodes"), "location") == [
        ("Alpha",),
        ("Bravo",),
        ("Charlie",),
    ]
    assert collect_sorted_rows(
        load(spark, out, "rejected_records"), "file_name", "reason"
    ) == [("b.csv", "unclosed quote")]

    cli.main(["query", "quantile_bands_absolute", "--data", out, "--out", out])
    assert collect_sorted_rows(
        load(spark, out, "quantile_bands_absolute"), "n", "median"
    ) == [(2, 20)]


def test_cli_lists_all_builtin_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.get_builtin_queries()
    )


def test_cli_reports_invalid_parameter_and_writes_no_output(out, capsys):
    with pytest.raises(SystemExit):
        cli.main(["cluster", "dbscan", "--k", "3", "--data", "nowhere", "--out", out])
    assert "takes no k" in capsys.readouterr().err
    assert not Path(out).exists()


def test_single_date_clustering_keeps_duplicate_rows_but_deduplicates_graph_overlay(
    spark, tmp_path, out
):
    data_dir = create_data_folder(
        tmp_path,
        panel=[
            *REPORTS,
            *REPORTS[:5],
            *make_feature_reports(VECTORS[::-1], "2022-03-06"),
        ],
    )
    feature_args = ["--features", "total_cases_per_million", "total_deaths_per_million"]
    cli.main(
        [
            "cluster",
            "dbscan",
            "--data",
            data_dir,
            "--out",
            out,
            "--date",
            "2021-03-07",
            *feature_args,
        ]
    )
    assert load(spark, out, "assignments").count() == len(REPORTS) + 5
    assert load(spark, out, "graph_overlay").count() == len(REPORTS)
    assert collect_sorted_rows(load(spark, out, "profiles"), "cluster") == [
        (0,),
        (1,),
        (2,),
    ]
