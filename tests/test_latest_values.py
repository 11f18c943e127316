import math
import re
import sys

import numpy as np

from placewise.columns import FEATURE_COLUMNS
from placewise.functions.aggregates import fixed_width_sort_key
from placewise.operators.catalogs import get_latest_values
from placewise.plans.arrays import create_small_dataframe
from placewise.queries.statistics import latest_snapshot
from tests.building import create_data_folder, day, make_panel, make_report
from tests.comparing import get_query_plan, collect_sorted_rows


def test_fixed_width_sort_key_orders_adjacent_doubles_at_all_magnitudes(spark):
    powers = [2.0**exponent for exponent in range(-1074, 1024)]
    magnitudes = {
        *powers,
        *np.nextafter(powers, 0),
        *np.nextafter(powers, math.inf),
        sys.float_info.max,
        math.inf,
    }
    values = sorted(
        {float(sign * magnitude) for magnitude in magnitudes for sign in (1, -1)}
    )
    pairs = [
        (order, value) for order in (-(2**31), -1, 0, 2**31 - 1) for value in values
    ]
    df = create_small_dataframe(spark, [*pairs, (0, None)], "day int, x double")

    *keys, null_key = (
        key for (key,) in df.select(fixed_width_sort_key("x", "day")).collect()
    )

    assert keys == sorted(set(keys)) and null_key is None


def test_latest_numeric_values_are_aggregated_without_sorting_panel(spark):
    rows = [
        make_report("A", "2021-03-07", gdp_per_capita=value)
        for value in (0.1, math.nextafter(0.1, 1), -5)
    ]
    panel_df = make_panel(
        spark,
        [
            *rows,
            make_report("A", "2020-01-01", gdp_per_capita=9),
            make_report("B", None, location="A"),
        ],
    )
    numeric_df = get_latest_values(panel_df, [*FEATURE_COLUMNS, "date"])
    mixed_type_df = get_latest_values(
        panel_df, ["iso_code", "gdp_per_capita"], first="gdp_per_capita"
    )

    assert "Sort" not in get_query_plan(numeric_df)
    plan_tree = get_query_plan(mixed_type_df).partition("\n\n")[0]
    assert "Sort" not in plan_tree[plan_tree.index("HashAggregate") :]
    assert collect_sorted_rows(numeric_df, "gdp_per_capita") == [
        (math.nextafter(0.1, 1),)
    ]
    assert collect_sorted_rows(mixed_type_df) == [("A", "B", math.nextafter(0.1, 1), 9)]


def test_snapshot_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, settings, capsys
):
    settings("spark.sql.adaptive.enabled", "false")

    latest_snapshot(
        spark, create_data_folder(tmp_path, panel=[make_report("A", "2021-03-07")])
    ).explain("codegen")

    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < 8000


def test_snapshot_handles_null_duplicate_and_malformed_rows(spark, tmp_path):
    # Synthetic dirty data: duplicates, same-day conflicts, null dates, codes and locations, and a non-numeric cell.
    rows = [
        make_report("A", "2021-03-07", total_cases=9, new_cases=-2, total_deaths=4),
        make_report("A", "2021-03-14", total_cases=5, new_cases="many"),
        make_report("A", "2021-03-14", total_cases=6),
        make_report(None, None, location="A", total_deaths=0),
        make_report("B", None),
        make_report("C", "2021-03-21", location=None, total_cases=1),
    ]

    latest_df = latest_snapshot(spark, create_data_folder(tmp_path, panel=rows * 2))

    assert collect_sorted_rows(
        latest_df,
        "location",
        "iso_code",
        "date",
        "total_cases",
        "new_cases",
        "total_deaths",
    ) == [
        ("A", "A", day("2021-03-14"), 6, -2, 0),
        ("B", "B", None, None, None, None),
    ]
