"""Test the statistics operators on a panel small enough to verify by hand."""

import math

import numpy as np
import pytest
from pytest import approx

from placewise.columns import MEASURE_COLUMNS
from placewise.operators import (
    bands,
    catalogs,
    correlation,
    distributions,
    requests,
    series,
)
from placewise.plans.arrays import create_small_dataframe
from placewise.queries import statistics
from placewise.sources.datasets import read_panel
from placewise.sources.outputs import load
from tests.building import (
    create_data_folder,
    day,
    make_panel,
    make_report,
    make_request,
    table,
)
from tests.comparing import get_query_plan, collect_sorted_rows

SUNDAY = "2021-03-07"
ROWS = [
    make_report(
        "AAA", SUNDAY, total_cases=100, new_cases=10, total_deaths=1, population=1e6
    ),
    make_report(
        "AAA",
        "2021-03-14",
        total_cases=150,
        new_cases=50,
        total_deaths=2,
        population=1e6,
    ),
    make_report("AAA", "2021-03-15", new_cases=0, population=1e6, location="Renamed"),
    make_report(
        "BBB", SUNDAY, total_cases=200, new_cases=20, total_deaths=4, population=4e6
    ),
    make_report("BBB", "2021-03-14", total_cases=260, new_cases=60, population=4e6),
    make_report(
        "CCC", SUNDAY, total_cases=300, new_cases=0, total_deaths=9, population=2e6
    ),
    make_report("DDD", SUNDAY, total_cases=1000, new_cases=70, total_deaths=30),
    make_report(
        "EEE", SUNDAY, total_cases=0, new_cases=0, total_deaths=0, population=0
    ),
    make_report(
        "FFF", "not a date", total_cases=5, new_cases=5, total_deaths=0, population=5e5
    ),
    make_report(
        "WLD",
        SUNDAY,
        total_cases=1600,
        new_cases=100,
        total_deaths=44,
        population=8e6,
        continent=None,
    ),
]


@pytest.fixture(scope="module")
def panel(spark):
    return make_panel(spark, ROWS)


def view(spark, measure="total_cases", per_million=False):
    schema = "measure_name string, date date, per_million boolean"
    return create_small_dataframe(spark, [(measure, day(SUNDAY), per_million)], schema)


@pytest.mark.parametrize(
    "measure, per_million, rollups, expected",
    [
        (
            "total_cases",
            False,
            False,
            (4, 400, 408.2483, 100, 175, 250, 475, 1000, 300),
        ),
        ("total_cases", True, False, (3, 100, 50, 50, 75, 100, 125, 150, 33.3333)),
        (
            "total_cases",
            False,
            True,
            (5, 640, 642.6508, 100, 200, 300, 1000, 1600, 528),
        ),
        ("new_cases", False, False, (3, 33.3333, 32.1455, 10, 15, 20, 45, 70, 24.4444)),
        ("icu_patients", False, True, (0, *[None] * 8)),
    ],
)
def test_descriptive_stats_for_single_date(
    spark, panel, measure, per_million, rollups, expected
):
    stats_df = distributions.describe(
        panel, view(spark, measure, per_million), rollups=rollups
    )
    assert collect_sorted_rows(stats_df, *distributions.DESCRIPTIVE_STATS) == [
        approx(expected, abs=1e-4)
    ]


def test_empty_dates_do_not_fall_back_to_nearby_dates(spark, panel):
    stats_df = distributions.five_date_descriptions(panel, view(spark), rollups=False)
    assert collect_sorted_rows(stats_df, "offset_days", "n") == [
        (-14, 0),
        (-7, 0),
        (0, 4),
        (7, 2),
        (14, 0),
    ]


def test_whiskers_end_at_last_value_within_tukey_fences(spark, panel):
    box_plots_df = distributions.box_plots(panel, view(spark), rollups=False)
    assert collect_sorted_rows(
        box_plots_df, "whisker_low", "whisker_high", "n_below", "n_above"
    ) == [(100, 300, 0, 1)]


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    rows = [
        make_report(f"C{i}", SUNDAY, total_cases=cases)
        for i, cases in enumerate([0.1, 0.1, 0.2, 0.3, 0.6])
    ]
    assert collect_sorted_rows(
        distributions.box_plots(make_panel(spark, rows), view(spark)),
        "whisker_high",
        "n_above",
    ) == [(0.6, 0)]


def test_histogram_puts_maximum_in_last_bin_and_handles_missing_population_column(
    spark, panel
):
    bins_df = distributions.histograms(panel.drop("population"), view(spark), bins=3)
    assert collect_sorted_rows(bins_df, "bin", "n", "bin_low", "bin_high") == [
        (1, 3, 1e8, 6e8),
        (2, 1, 6e8, 11e8),
        (3, 1, 11e8, 16e8),
    ]


def test_bands_are_clamped_at_zero_and_return_null_for_out_of_range_level(panel):
    first_day = (
        bands.compute_quantile_bands(panel, levels={"p90": 0.9, "extra": 1.5})
        .orderBy("date")
        .first()
    )
    assert first_day[2:] == approx((4, 400, 408.2483, 790, None, 0, 808.2483), abs=1e-4)


def test_series_default_null_values_to_zero_and_null_population_to_one(panel):
    assert collect_sorted_rows(
        series.place_series(panel, ["AAA", "unknown"]), "date", "cases"
    ) == [
        (day(SUNDAY), 100),
        (day("2021-03-14"), 150),
        (day("2021-03-15"), 0),
    ]
    assert collect_sorted_rows(
        series.place_series(panel, ["DDD"], per_million=True), "cases"
    ) == [(1e9,)]


def test_map_points_are_log_scaled(panel):
    points_df = series.build_map_points(panel, [day("2021-03-14")], scales=[True])
    expected = [(math.log(66), 0), (math.log(151), math.log(3))]
    assert collect_sorted_rows(points_df, "log_cases", "log_deaths") == [
        approx(row) for row in expected
    ]


def test_catalogs(panel):
    assert collect_sorted_rows(catalogs.build_directory(panel))[:2] == [
        ("AAA", "Renamed", 0),
        ("BBB", "BBB", 1),
    ]
    assert catalogs.get_codes_at_positions(panel, [0, 6, 10]) == {0: "AAA", 6: "WLD"}
    assert [
        is_active
        for _, is_active in collect_sorted_rows(
            catalogs.summarize_dates(panel), "date", "is_active"
        )
    ] == [True, True, False]


def test_latest_values_can_come_from_different_dates(panel):
    latest_df = catalogs.get_latest_values(panel, ["total_cases", "total_deaths"])
    assert ("BBB", 260, 4) in collect_sorted_rows(latest_df)


def test_correlation_uses_pairwise_complete_rows(panel):
    matrix_df = correlation.compute_correlation_matrix(
        panel, ["total_deaths", "total_cases"]
    )
    assert collect_sorted_rows(matrix_df) == [
        approx(("total_cases", "total_deaths", 8, 0.996765))
    ]


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "'all' AS key", "0.1D AS x", "double(id) AS y"
    )
    assert collect_sorted_rows(
        correlation.correlate(df, ["key"], {"xy": ("x", "y")})
    ) == [("all", 1000, None)]


def test_invalid_box_requests_are_rejected_and_valid_ones_processed(
    spark, tmp_path, out
):
    request_rows = [
        make_request(1, "box", measure_name="total_cases", anchor_date=day(SUNDAY)),
        make_request(2, "box", measure_name="Total_Cases", anchor_date=day(SUNDAY)),
        make_request(3, "box", measure_name="total_cases"),
    ]
    result_df = statistics.requested_five_dates(
        spark,
        create_data_folder(tmp_path, panel=ROWS, view_requests=request_rows * 2),
        out,
    )
    assert collect_sorted_rows(result_df, "request_id", "slot", "n") == [
        (1, -2, 0),
        (1, -1, 0),
        (1, 0, 5),
        (1, 1, 2),
        (1, 2, 0),
    ]
    rejected_rows = collect_sorted_rows(
        load(spark, out, "refused_requests"), "request_id", "reason"
    )
    assert rejected_rows == [(2, "unknown measure"), (3, "missing date")]
    assert requests.refused_requests(
        table(spark, "view_requests", request_rows), "distribution"
    ).isEmpty()


def test_approximate_quantiles_have_rank_error_within_one_percent(spark, sample_data):
    yearly_df = read_panel(spark, sample_data).selectExpr(
        "* EXCEPT (date)", "trunc(date, 'year') AS date"
    )
    long_pdf = (
        yearly_df.toPandas()
        .dropna(subset="continent")
        .melt("date", list(MEASURE_COLUMNS), "measure_name")
    )
    groups = long_pdf[long_pdf.value > 0].groupby(["measure_name", "date"])["value"]
    approx_bands = bands.sketched_bands(yearly_df).collect()
    assert len(approx_bands) == groups.ngroups
    for row in approx_bands:
        values = np.sort(groups.get_group((row.measure_name, row.date)))
        assert (row.n, row.mean) == (len(values), approx(values.mean()))
        for name, level in bands.BAND_LEVELS.items():
            min_rank = max(1, math.floor((level - 0.01) * row.n))
            max_rank = min(row.n, math.ceil((level + 0.01) * row.n) + 1)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_data):
    plan = get_query_plan(statistics.quantile_bands_absolute(spark, sample_data))
    assert "ReadSchema: struct<continent:string,date:string,total_cases:string>" in plan
    assert "PushedFilters: [IsNotNull(continent)" in plan
    assert "PushedFilters: [In(iso_code" in get_query_plan(
        statistics.preset_place_series(spark, sample_data)
    )
