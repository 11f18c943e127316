from pathlib import Path

import pytest

from placewise import cli
from placewise.jobs.any_panel import analyse_panel
from placewise.plans.arrays import create_small_dataframe
from placewise.sources.outputs import load
from placewise.sources.roles import Roles
from tests.building import day
from tests.comparing import assert_same_rows, collect_sorted_rows

MONDAY = day("2024-01-01")
TUESDAY = day("2024-01-02")


def test_writes_all_four_tables_despite_conflicting_column_names_and_invalid_values(
    spark, tmp_path, out
):
    # Synthetic sales data whose column names match the panel schema but have different meanings.
    rows = [
        (10, "2024-01-01", "x", 2.0, "4", 0.5),
        (10, "2024-01-01", "x", 2.0, "8", float("inf")),
        (9, "2024-01-01", "x", 0.0, "2", 0.25),
        (None, "2024-01-01", "x", 1.0, "6", None),
        (9, "2024-01-02", None, 1.0, "n.d.", 0.75),
        (11, "never", "x", 1.0, "1", None),
    ]
    schema = "date int, location string, kind string, units double, `net sales.eur` string, population double"
    create_small_dataframe(spark, rows, schema).write.parquet(
        path := str(tmp_path / "sales")
    )
    role_args = "--entity date --date location --group kind --denominator units --rates population".split()

    cli.main(
        [
            "analyse",
            "--table",
            path,
            "--out",
            out,
            *role_args,
            "--measures",
            "net sales.eur",
            "population",
        ]
    )

    assert collect_sorted_rows(load(spark, out, "entities"), "entity", "position") == [
        (9, 0),
        (10, 1),
        (11, 2),
    ]
    assert collect_sorted_rows(load(spark, out, "dates")) == [(MONDAY, 4), (TUESDAY, 1)]
    bands = collect_sorted_rows(
        load(spark, out, "bands"), "measure_name", "date", "n_entities", "n", "median"
    )
    assert bands == [
        ("net sales.eur", MONDAY, 1, 3, 4e6),
        ("population", MONDAY, 2, 2, 0.375),
    ]
    features = load(spark, out, "features")
    assert features.columns == [
        "date",
        "net sales.eur",
        "population",
        "z_net sales.eur",
        "z_population",
    ]
    assert_same_rows(features.collect(), [(9, 2, 0.75, -1, 1), (10, 8, 0.5, 1, -1)])


def test_timestamp_to_date_ignores_session_time_zone(spark, settings):
    settings("spark.sql.session.timeZone", "Asia/Tokyo")
    df = spark.sql(
        "SELECT 1 AS who, TIMESTAMP '2024-01-01 23:30:00Z' AS at, 1 AS amount"
    )
    assert collect_sorted_rows(Roles("who", "at", ["amount"]).panel(df), "date") == [
        (MONDAY,)
    ]


def test_rejects_missing_role_columns_before_writing(spark, out):
    df = spark.sql("SELECT 1 AS who, current_date() AS at, 1 AS amount")
    with pytest.raises(ValueError, match="weight"):
        analyse_panel(df, Roles("who", "at", ["amount"], denominator="weight"), out)
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "measures, rates", [([], []), ("amount", []), (["a", "a"], []), (["a"], ["b"])]
)
def test_rejects_invalid_column_roles(measures, rates):
    with pytest.raises(ValueError):
        Roles("who", "at", measures, rates=rates)
