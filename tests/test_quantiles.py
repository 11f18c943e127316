import numpy as np
import pytest

from placewise.operators import quantiles, selection
from placewise.operators.quantiles import (
    WideSeries,
    mean_abs_deviation,
    compute_quantiles,
    summarize,
)
from placewise.plans.arrays import create_small_dataframe
from placewise.queries import statistics
from tests.building import create_dirty_data_folder
from tests.comparing import assert_matches_sql, assert_same_rows

_rng = np.random.default_rng(0)
GROUPS = {
    "single": [4.0],
    "even": [1.0, 2.0, 3.0, 10.0],
    "constant": [0.1] * 500,
    "mostly ties": [*[5.0] * 400, *_rng.uniform(4.99, 5.01, 300)],
    "heavy tail": _rng.lognormal(0, 5, 900),
    "both signs": [*_rng.normal(size=400), 0.0, -0.0, 5e-324, -1e100],
    "narrow": [999.0, 1001.0, *(1000 + _rng.uniform(0, 1e-6, 700))],
}
QUANTILE_LEVELS = {
    "lowest": 0,
    "p25": 0.25,
    "median": 0.5,
    "also_median": 0.5,
    "p999": 0.999,
    "highest": 1,
}


@pytest.fixture(params=["sorting", "selection"])
def values(request, spark, monkeypatch):
    if request.param == "selection":
        monkeypatch.setattr(selection, "MAX_SORTED_VALUES", 20)
    rows = [(name, float(value)) for name, group in GROUPS.items() for value in group]
    df = create_small_dataframe(
        spark, [*rows, ("empty", None), (None, None)], "name string, x double"
    ).repartition(4)
    return WideSeries(df.selectExpr("*", "IF(name = 'even', x, NULL) AS y"), ["x", "y"])


def test_summary_statistics_match_numpy(values):
    expected = []
    for name, series in [*((name, "x") for name in GROUPS), ("even", "y")]:
        x = np.array(GROUPS[name])
        stats = (
            len(x),
            x.mean(),
            x.std(ddof=1) if len(x) > 1 else None,
            x.min(),
            x.max(),
        )
        expected.append(
            (
                name,
                series,
                *stats,
                *np.quantile(x, list(QUANTILE_LEVELS.values())),
                np.abs(x - x.mean()).mean(),
            )
        )
    assert_same_rows(
        summarize(values, ["name"], QUANTILE_LEVELS, abs_deviation=True), expected
    )


def test_quantile_levels_can_differ_between_groups(spark, values):
    requested_levels = [
        ("even", 0.5),
        ("even", 0.9),
        ("heavy tail", 0.123),
        ("mostly ties", 1.0),
    ]
    levels_df = create_small_dataframe(
        spark, [*requested_levels, ("absent", 0.5)], "name string, level double"
    )
    expected = [
        (name, "x", level, np.quantile(GROUPS[name], level))
        for name, level in requested_levels
    ]
    expected += [("even", "y", 0.5, 2.5), ("even", "y", 0.9, 7.9)]
    assert_same_rows(compute_quantiles(values, ["name"], levels_df), expected)


def test_absolute_deviation_is_computed_around_the_mean(spark):
    df = create_small_dataframe(
        spark,
        [("a", x) for x in (100.0, 200.0, 300.0, 1000.0)],
        "name string, value double",
    )
    assert_same_rows(mean_abs_deviation(df, ["name"]), [("a", 300.0)])


def test_out_of_range_quantile_level_raises(values):
    with pytest.raises(ValueError, match="between 0 and 1"):
        summarize(values, ["name"], {"p150": 1.5})


@pytest.mark.parametrize(
    "name",
    [
        "all_measures_five_dates",
        "quantile_bands_per_million",
        "requested_quantile_lines",
    ],
)
def test_queries_match_sql_when_date_groups_exceed_sort_limit(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(selection, "MAX_SORTED_VALUES", 10)
    data_dir = create_dirty_data_folder(tmp_path)
    assert_matches_sql(getattr(statistics, name)(spark, data_dir), name, data_dir)


def test_skewed_groups_require_two_scans_and_sort_few_values(spark, monkeypatch):
    monkeypatch.setattr(selection, "MAX_SORTED_VALUES", 100)
    partition_scans = spark.sparkContext.accumulator(0)
    tally_dfs = []
    monkeypatch.setattr(
        quantiles,
        "tally",
        lambda *args: tally_dfs.append(selection.tally(*args)) or tally_dfs[0],
    )

    def count_scans(batches):
        partition_scans.add(1)
        return batches

    key_expr = "IF(id < 300, id % 3, -1 - id % 2) AS key"
    narrow_range_expr = "1000 + pmod(xxhash64(id), 10000000) / 1e12"
    df = spark.range(100_000, numPartitions=5).selectExpr(
        key_expr, f"IF(id % 6 = 0, 1000.000005D, {narrow_range_expr}) AS x"
    )
    instrumented_series = WideSeries(df.mapInArrow(count_scans, df.schema), ["x"])

    summary_rows = summarize(
        instrumented_series, ["key"], QUANTILE_LEVELS, abs_deviation=True
    ).collect()

    assert partition_scans.value == 2 * 5 and tally_dfs[0].count() < 5_000
    groups = dict(list(df.toArrow().to_pandas().groupby("key").x))
    assert len(summary_rows) == len(groups)
    for row in summary_rows:
        expected = np.quantile(groups[row.key], list(QUANTILE_LEVELS.values()))
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=3e-16, abs=0
        )


@pytest.mark.parametrize("most_sorted", [100, 1])
def test_stddev_of_extreme_values_does_not_overflow_or_underflow(
    spark, monkeypatch, most_sorted
):
    monkeypatch.setattr(selection, "MAX_SORTED_VALUES", most_sorted)
    df = create_small_dataframe(
        spark,
        [(1.0, 1e-200), (2.0, 2e-200), (1e160, 3e-200)],
        "huge double, tiny double",
    )
    stddev_by_series = dict(
        summarize(WideSeries(df, df.columns), [], {}).select("series", "std").collect()
    )
    assert stddev_by_series == pytest.approx(
        {"huge": 1e160 / 3**0.5, "tiny": 1e-200}, rel=1e-12, abs=0
    )
