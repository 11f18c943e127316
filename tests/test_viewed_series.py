"""Test that distribution operators read, checkpoint and shuffle only the values requested by views."""

import pytest

from placewise.operators import distributions, quantiles, requests, selection
from placewise.plans.arrays import create_small_dataframe
from tests.building import day, make_panel, make_report, make_request, table
from tests.comparing import assert_same_rows, collect_sorted_rows

FIRST, SECOND = "2021-03-07", "2021-03-14"
ROWS = [
    make_report(
        "AAA", FIRST, total_cases=10, new_cases=1, positive_rate=0.5, population=1e6
    ),
    make_report("AAA", SECOND, total_cases=20, new_cases=2, population=1e6),
    make_report("BBB", SECOND, total_cases=30, new_cases=6, population=2e6),
]


def make_views_df(spark, *views):
    rows = [
        (measure, date and day(date), per_million)
        for measure, date, per_million in views
    ]
    return create_small_dataframe(
        spark, rows, "measure_name string, date date, per_million boolean"
    )


def make_distribution_requests(spark, *request_specs):
    request_rows = [
        make_request(
            request_id,
            "distribution",
            measure_name=measure,
            anchor_date=date and day(date),
        )
        for request_id, (measure, date) in enumerate(request_specs)
    ]
    return table(spark, "view_requests", request_rows * 2)


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames checkpointed by the distributions and requests modules."""
    checkpointed_dfs = []
    original_checkpoint = distributions.checkpoint
    for module in (distributions, requests):
        monkeypatch.setattr(
            module,
            "checkpoint",
            lambda df: checkpointed_dfs.append(original_checkpoint(df))
            or checkpointed_dfs[-1],
        )
    return checkpointed_dfs


def test_histogram_requests_checkpoint_panel_once_with_only_requested_values(
    spark, stored
):
    requests_df = make_distribution_requests(
        spark, ("total_cases", FIRST), ("new_cases", SECOND)
    )

    result_df = requests.answer_histogram_requests(make_panel(spark, ROWS), requests_df)

    assert collect_sorted_rows(result_df, "request_id", "n", "lo", "hi") == [
        (0, 1, 10, 10),
        (1, 2, 2, 3),
    ]
    panel_checkpoints = [
        df.drop("date", "population") for df in stored if "request_id" not in df.columns
    ]
    assert [collect_sorted_rows(df) for df in panel_checkpoints] == [
        [(None, 10), (2, None), (6, None)]
    ]


def test_histogram_requests_handle_null_duplicate_and_malformed_rows(spark):
    # Synthetic dirty data: a duplicate row, a null date, a null place, a zero population and a non-numeric value.
    dirty_rows = [
        ROWS[0],
        make_report("CCC", None, total_cases=7),
        make_report(None, FIRST, total_cases=40, population=0),
    ]
    panel_df = make_panel(
        spark,
        [
            *ROWS,
            *dirty_rows,
            make_report("DDD", FIRST, total_cases="many", positive_rate=-1),
        ],
    )
    request_specs = [
        ("total_cases", FIRST),
        ("positive_rate", FIRST),
        ("positive_rate", SECOND),
    ]
    request_specs += [(None, FIRST), ("total_cases", None), ("population", SECOND)]

    result_df = requests.answer_histogram_requests(
        panel_df, make_distribution_requests(spark, *request_specs)
    )

    assert_same_rows(
        result_df.select("request_id", "status", "n", "mean", "lo", "hi", "bin_counts"),
        [
            (0, "ok", 3, 20, 10, 4e7, [2, *[0] * 48, 1]),
            (1, "ok", 2, 0.5, 0.5, 0.5, [2, *[0] * 49]),
            (2, "empty", 0, None, None, None, []),
            *(
                (request_id, "invalid", 0, None, None, None, [])
                for request_id in (3, 4, 5)
            ),
        ],
    )


def test_population_scales_other_measures_on_dates_where_it_is_not_requested(spark):
    views_df = make_views_df(
        spark, ("population", FIRST, False), ("new_cases", SECOND, None)
    )
    bins_df = distributions.bin_counts(
        make_panel(spark, ROWS), views_df, ["population", "new_cases"], bins=1
    )
    assert collect_sorted_rows(bins_df) == [
        (day(FIRST), "population", 1e6, 1e6, 1, 1),
        (day(SECOND), "new_cases", 2, 3, 1, 2),
    ]


def test_each_scale_is_materialized_only_for_its_requested_dates(spark):
    views_df = make_views_df(
        spark, ("total_cases", FIRST, False), ("total_cases", SECOND, True)
    )
    series = distributions.materialize_series(make_panel(spark, ROWS), views_df).series
    assert collect_sorted_rows(series.unpivot(["date"])) == [
        (day(FIRST), "total_cases absolute", 10),
        (day(SECOND), "total_cases per million", pytest.approx(15)),
        (day(SECOND), "total_cases per million", pytest.approx(20)),
    ]


@pytest.mark.parametrize(
    "most_sorted, sketched_dates", [(100, []), (3, [SECOND]), (1, [FIRST, SECOND])]
)
def test_box_requests_sketch_only_dates_exceeding_sort_limit(
    spark, monkeypatch, most_sorted, sketched_dates
):
    sketch_dfs = []
    original_checkpoint = quantiles.checkpoint
    monkeypatch.setattr(selection, "MAX_SORTED_VALUES", most_sorted)
    monkeypatch.setattr(
        quantiles,
        "checkpoint",
        lambda df: sketch_dfs.append(original_checkpoint(df)) or sketch_dfs[-1],
    )
    # Synthetic dirty data: duplicate rows, a null date, a null place and a null population.
    dirty_rows = [
        *ROWS[:2],
        make_report("CCC", None, total_cases=7),
        make_report(None, SECOND, total_cases=50),
    ]
    request_rows = [
        make_request(1, "box", measure_name="total_cases", anchor_date=day(FIRST)),
        make_request(
            2,
            "box",
            measure_name="total_cases",
            anchor_date=day(SECOND),
            per_million=True,
            week_step=0,
        ),
        make_request(3, "box", measure_name=None, anchor_date=day(FIRST)),
    ]

    result_df = requests.answer_box_requests(
        make_panel(spark, [*ROWS, *dirty_rows]),
        table(spark, "view_requests", request_rows * 2),
    )

    assert_same_rows(
        result_df.select(
            "request_id", "slot", "n", "mean", "p25", "median", "mean_abs_dev"
        ),
        [
            *((1, slot, 0, None, None, None, None) for slot in (-2, -1, 2)),
            (1, 0, 2, 10, 10, 10, 0),
            (1, 1, 4, 30, 20, 25, 10),
            *(
                (2, slot, 3, 55 / 3, 17.5, 20, 20 / 9)
                for slot in distributions.WINDOW_OFFSETS
            ),
        ],
    )
    assert (
        sorted(
            {
                str(date)
                for df in sketch_dfs
                for (date,) in collect_sorted_rows(df, "date")
            }
        )
        == sketched_dates
    )
