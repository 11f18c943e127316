import pytest
from pyspark.sql import functions as F
from pytest import approx

from placewise.functions.labels import LabelRule, cluster_label
from placewise.operators.clustering.profiles import (
    compute_feature_contrasts,
    build_cluster_profiles,
    sample_members,
)
from placewise.plans.arrays import create_small_dataframe
from tests.building import make_feature_table
from tests.comparing import get_query_plan, collect_sorted_rows

GDP = "gdp_per_capita"
HDI = "human_development_index"
DEATHS = "total_deaths_per_million"
NEW_DEATHS = "new_deaths_per_million"
CASES = "total_cases_per_million"
VACCINATED_COLUMN = "people_fully_vaccinated_per_hundred"


def get_cluster_label(spark, high, low, **options):
    features_df = create_small_dataframe(
        spark, [(high, low)], "high array<string>, low array<string>"
    )
    return features_df.select(
        cluster_label(F.col("high"), F.col("low"), F.lit(12), **options)
    ).first()[0]


@pytest.mark.parametrize(
    "high, low, wording",
    [
        (["aged_65_older", GDP], [], "developed, ageing"),
        (
            [],
            [VACCINATED_COLUMN, DEATHS, HDI],
            "developing, low health impact, poorly covered",
        ),
        ([CASES, NEW_DEATHS], [DEATHS], "high health impact, high spread"),
        (
            [VACCINATED_COLUMN, "population_density", CASES],
            [],
            "high spread, dense, well covered",
        ),
        ([GDP], [CASES, HDI, "aged_65_older"], f"high {GDP}, low {CASES}, low {HDI}"),
        ([], [], "average"),
    ],
)
def test_label_rules(spark, high, low, wording):
    assert get_cluster_label(spark, high, low) == f"{wording} (12 places)"


def test_rules_and_display_names_can_be_overridden(spark):
    assert (
        get_cluster_label(
            spark, ["beds"], [], rules=[LabelRule(("beds",), "well equipped")]
        )
        == "well equipped (12 places)"
    )
    names = {CASES: "case rate"}
    assert (
        get_cluster_label(spark, ["beds"], [CASES], display_names=names)
        == "high beds, low case rate (12 places)"
    )


def test_contrast_is_ratio_of_raw_means_and_requires_positive_overall_mean(spark):
    feature_table = make_feature_table(
        spark, [(0, -5), (1, -5), (4, 1), (6, 1)], clusters=[0, 0, 1, 1]
    )
    assert collect_sorted_rows(
        compute_feature_contrasts(feature_table.points, feature_table.scaling),
        "cluster",
        "feature",
        "ratio",
        "direction",
    ) == [
        approx((0, CASES, 0.1818, "low"), abs=1e-4),
        (0, DEATHS, None, None),
        approx((1, CASES, 1.8182, "high"), abs=1e-4),
        (1, DEATHS, None, None),
    ]


def test_label_uses_features_beyond_top_three_and_ties_keep_column_order(spark):
    feature_table = make_feature_table(
        spark, [(9, 9, 9, 9, 2, 1), (1, 1, 1, 1, 1, 1)], clusters=[0, 1]
    )
    label, high_features = (
        build_cluster_profiles(feature_table.points, feature_table.scaling)
        .filter("cluster = 0")
        .select("label", "high_features")
        .first()
    )
    assert label == "developed, high health impact, high spread, ageing (1 places)"
    assert high_features == [CASES, DEATHS, GDP]


def test_sample_members_applies_group_limit_before_shuffle(spark):
    assignments_df = spark.range(100, numPartitions=4).selectExpr(
        "string(id) AS location", "int(id % 2) AS cluster"
    )
    assert "row_number(), 5, Partial" in get_query_plan(sample_members(assignments_df))
