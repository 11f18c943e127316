import datetime

import pytest

from placewise.functions.parsing import parse_date, parse_number
from placewise.plans.arrays import create_small_dataframe
from placewise.sources.panel import cast_panel_types
from tests.building import day, make_panel, make_report, table
from tests.comparing import assert_same_rows, collect_sorted_rows

# Synthetic input values, many of them deliberately malformed.
VALID_NUMBERS = {
    "12": 12.0,
    " 1204.0 ": 1204.0,
    "-.5": -0.5,
    "+5.": 5.0,
    "1.20400E+03": 1204.0,
}
VALID_NUMBERS |= {"1e-999": 0.0, "1e308": 1e308}
INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "1e",
    "e5",
    "1 2",
    "1,204",
    "14d",
    "2f",
    "0x1p3",
    "inf",
    "-Infinity",
    "NaN",
    "1e999",
]
INVALID_NUMBERS += ["\t1", "1\n", "١٢", "1..2", "--1", "<5", None]
VALID_DATES = {
    "2021-03-07": day("2021-03-07"),
    "  2020-02-29 ": day("2020-02-29"),
    "0001-01-01": datetime.date.min,
}
INVALID_DATES = [
    "",
    "2021-02-30",
    "2021-3-7",
    "2021-03",
    "07/03/2021",
    "0000-01-01",
    "2021-03-07T00",
    "2021-03-07\n",
    None,
]


@pytest.mark.parametrize(
    "parse, valid, invalid",
    [
        (parse_number, VALID_NUMBERS, INVALID_NUMBERS),
        (parse_date, VALID_DATES, INVALID_DATES),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid_ones(
    spark, parse, valid, invalid
):
    df = create_small_dataframe(
        spark, [(text,) for text in [*valid, *invalid]], "cell string"
    )
    assert dict(df.select("cell", parse("cell")).collect()) == valid | dict.fromkeys(
        invalid
    )


def test_strict_cast_raises_on_invalid_text_but_allows_nulls(spark):
    valid_df = table(
        spark,
        "panel",
        [make_report("A", "2021-03-07", total_cases=3), make_report("B", None)],
    )
    assert collect_sorted_rows(
        cast_panel_types(valid_df, strict=True), "iso_code", "total_cases"
    ) == [("A", 3.0), ("B", None)]
    with pytest.raises(Exception, match="Invalid text in column total_cases: n.d."):
        cast_panel_types(
            table(spark, "panel", [make_report("A", None, total_cases="n.d.")]),
            strict=True,
        ).collect()


def test_casting_typed_panel_only_converts_nan_to_null(spark):
    typed_df = make_panel(spark, [make_report("A", "2021-03-07", total_cases=3)])
    assert_same_rows(
        cast_panel_types(typed_df.fillna({"new_cases": float("nan")})), typed_df
    )


def test_casts_additional_numeric_columns(spark):
    raw_df = table(spark, "panel", [make_report("A", None)]).selectExpr(
        "*", "' 2.5' AS hospital_beds"
    )
    assert collect_sorted_rows(
        cast_panel_types(raw_df, numbers=["hospital_beds"]), "hospital_beds"
    ) == [(2.5,)]


def test_cast_raises_on_missing_key_columns(spark):
    with pytest.raises(ValueError, match="location, date"):
        cast_panel_types(table(spark, "panel", []).drop("date", "location"))
