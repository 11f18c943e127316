"""Query tests on small inputs with manually calculated expected values."""

import math

from placewise.columns import FEATURE_COLUMNS, LABEL_FEATURE_COLUMNS
from placewise.queries import clusters, loading, statistics, streams
from tests.building import (
    create_data_folder,
    day,
    make_report,
    make_request,
    make_revision,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

SUNDAY, LATER = "2021-03-07", "2021-03-14"


def make_cases_report(code, date, total, **overrides):
    """Build a report with a default population of one million, so cases per million equal total cases."""
    return make_report(code, date, total_cases=total, **{"population": 1e6} | overrides)


def make_single_feature_report(code, value):
    """Build a report with the first feature set to `value` and all other features set to 1."""
    return make_report(
        code, SUNDAY, **dict.fromkeys(FEATURE_COLUMNS, 1) | {FEATURE_COLUMNS[0]: value}
    )


def make_entries(*pairs):
    return [
        {"entry_id": entry_id, "location": location, "group_no": group}
        for entry_id, (location, group) in enumerate(pairs)
    ]


def test_habitual_outliers_exclude_values_equal_to_iqr_bounds(spark, tmp_path):
    # On both dates the quartiles are 10 and 14, so the 1.5 * IQR bounds are 4 and 20.
    iqr_rows = [
        make_cases_report(code, date, total)
        for date in (SUNDAY, LATER)
        for code, total in (("B", 10), (None, 12), ("C", 14))
    ]
    extreme_rows = [
        make_cases_report("A", SUNDAY, 4),
        make_cases_report("D", SUNDAY, 21),
        make_cases_report("A", LATER, 3),
        make_cases_report("D", LATER, 20),
    ]
    excluded_rows = [
        make_cases_report("World", SUNDAY, 999, continent=None),
        make_cases_report("A", SUNDAY, 0),
        make_cases_report("A", LATER, 5, population=0),
    ]
    result_df = statistics.habitual_outliers(
        spark,
        create_data_folder(tmp_path, panel=iqr_rows + extreme_rows + excluded_rows),
    )
    assert collect_sorted_rows(result_df) == [
        ("A", 2, 1, 0, day(LATER), day(LATER)),
        ("D", 2, 0, 1, day(SUNDAY), day(SUNDAY)),
    ]


def test_duplicate_key_audit_groups_by_parsed_date_and_compares_raw_values(
    spark, tmp_path
):
    rows = [
        make_cases_report("A", SUNDAY, 5),
        make_cases_report("A", SUNDAY, 5),
        make_cases_report("A", f" {SUNDAY}", 5),
        make_cases_report("A", SUNDAY, "9.0"),
    ]
    rows += [
        make_cases_report("B", SUNDAY, "n.d."),
        make_cases_report(None, SUNDAY, 1),
        make_cases_report("C", None, 1),
    ] * 2 + [make_cases_report("D", SUNDAY, 1)]
    result_df = loading.repeated_key_audit(
        spark, create_data_folder(tmp_path, panel=rows)
    )
    assert collect_sorted_rows(result_df) == [
        ("A", day(SUNDAY), 4, 3, 5, 9),
        ("B", day(SUNDAY), 2, 1, None, None),
    ]


def test_requested_series_deduplicate_requests(spark, tmp_path):
    panel = [
        make_cases_report("A", SUNDAY, 6, population=2e6, total_deaths=2),
        make_cases_report("A", None, 3, population=0),
    ]
    request_params = [(1, None), (1, None), (2, False), (3, True)]
    requests = [
        make_request(request_id, "series", iso_code="A", per_million=per_million)
        for request_id, per_million in request_params
    ]
    requests += [
        make_request(4, "series", iso_code="a"),
        make_request(5, "series"),
        make_request(6, "box", iso_code="A"),
    ]
    folder = create_data_folder(tmp_path, panel=panel, view_requests=requests)
    assert collect_sorted_rows(statistics.requested_place_series(spark, folder)) == [
        ("A", False, 2, None, 3, 0),
        ("A", False, 2, day(SUNDAY), 6, 2),
        ("A", True, 1, None, 3e6, 0),
        ("A", True, 1, day(SUNDAY), 3, 1),
    ]


def test_cluster_bands_use_first_group_entry_per_location(spark, tmp_path):
    panel = [
        make_cases_report("A", SUNDAY, 1),
        make_cases_report("A", SUNDAY, 1),
        make_cases_report("B", SUNDAY, 10),
        make_cases_report("C", SUNDAY, 7),
    ]
    folder = create_data_folder(
        tmp_path,
        panel=panel,
        place_groups=make_entries(("A", 2), ("B", 2), ("A", 3), ("c", 2)),
    )
    std = math.sqrt(27)
    assert_same_rows(
        statistics.cluster_quantile_bands(spark, folder),
        [
            (-1, day(SUNDAY), 1, 7, 0, 7, 7, 7, 7, 7, 7),
            (2, day(SUNDAY), 3, 4, std, 1, 1, 5.5, 8.2, 0, 4 + std),
        ],
    )


def test_box_plot_points_join_to_every_matching_anchor_date(spark, tmp_path):
    panel = [
        make_cases_report("A", "2021-03-21", 5, population=0),
        make_cases_report("B", "2021-02-21", 8),
        make_cases_report("C", "2021-03-08", 1),
    ]
    panel += [
        make_cases_report("D", SUNDAY, 0),
        make_cases_report("World", SUNDAY, 9, continent=None),
    ]
    folder = create_data_folder(
        tmp_path,
        panel=panel,
        study_dates=[{"study_date": day(date)} for date in (SUNDAY, LATER)],
    )
    assert collect_sorted_rows(statistics.five_date_points(spark, folder)) == [
        (day(SUNDAY), -14, day("2021-02-21"), "B", "B", 8, 8),
        (day(SUNDAY), 14, day("2021-03-21"), "A", "A", 5, None),
        (day(LATER), 7, day("2021-03-21"), "A", "A", 5, None),
    ]


def test_feature_coverage_distinguishes_single_from_multiple_missing_features(
    spark, tmp_path
):
    first_feature, second_feature, *other_features = LABEL_FEATURE_COLUMNS
    other_values = dict.fromkeys(other_features, 1)
    panel = [
        make_report("A", SUNDAY, **other_values, **{first_feature: 1}),
        make_report("A", None, **{second_feature: 0}),
    ]
    panel += [
        make_report(
            "B", SUNDAY, **other_values, **{first_feature: "n.d.", second_feature: 1}
        )
    ]
    panel += [make_report("C", SUNDAY, **other_values), make_report(None, SUNDAY)]
    expected = [
        (first_feature, True, 1, 2, 1, 1),
        (second_feature, True, 2, 1, 0, 1),
        ("hospital_beds", False, None, None, None, 1),
    ]
    result_df = clusters.feature_coverage(
        spark, create_data_folder(tmp_path, panel=panel)
    )
    assert_same_rows(
        result_df, expected + [(name, True, 3, 0, 0, 1) for name in other_features]
    )


def test_hdi_correlation_requires_nonzero_variance_in_both_columns(spark, tmp_path):
    def make_hdi_report(date, hdi, cases, deaths, **overrides):
        outcomes = {
            "total_cases_per_million": cases,
            "total_deaths_per_million": deaths,
        }
        return make_report(
            "A", date, human_development_index=hdi, **outcomes, **overrides
        )

    panel = [
        make_hdi_report(SUNDAY, 0.1, -1, 4),
        make_hdi_report(SUNDAY, 0.2, 1, 4),
        make_hdi_report(SUNDAY, 0.3, 0, None),
        make_hdi_report(SUNDAY, None, 50, 1),
    ]
    panel += [
        make_hdi_report(SUNDAY, 0.9, 9, 9, continent=None),
        make_hdi_report(LATER, 0.5, 1, None),
        make_hdi_report(None, 0.5, 1, 1),
    ]
    result_df = statistics.hdi_outcome_correlation(
        spark, create_data_folder(tmp_path, panel=panel)
    )
    assert_same_rows(
        result_df, [(day(SUNDAY), 3, 0.5, 2, None), (day(LATER), 1, None, 0, None)]
    )


def test_correlations_handle_values_whose_squares_overflow_or_underflow(
    spark, tmp_path
):
    totals = {
        "huge": (1, 2, 1e160),
        "tiny": (1e-200, 3e-200, 2e-200),
        "zero": (0, 0, 0),
    }
    panel = [
        make_cases_report(code, SUNDAY, total, total_deaths=deaths)
        for code in totals
        for deaths, total in enumerate(totals[code])
    ]
    folder = create_data_folder(tmp_path, panel=panel)
    per_place_df = statistics.cases_deaths_correlation(spark, folder).select(
        "iso_code", "n_total_pairs", "r_total"
    )
    assert_same_rows(
        per_place_df,
        [("huge", 3, math.sqrt(3) / 2), ("tiny", 3, 0.5), ("zero", 3, None)],
    )
    overall_df = statistics.measure_correlation_matrix(spark, folder).filter("n > 0")
    assert_same_rows(overall_df, [("total_cases", "total_deaths", 9, math.sqrt(3) / 4)])


def test_dbscan_parameter_sweep_on_one_dimensional_data(spark, tmp_path):
    # The standard deviation is 12.7, so the eps values correspond to 2.5, 3.8, 6.3 and 10.1 in unscaled units.
    panel = [
        make_single_feature_report(code, value)
        for code, value in enumerate([-25, -3, -3, -3, 0, 2, 2, 2, 28])
    ]
    result_df = clusters.dbscan_parameter_sweep(
        spark, create_data_folder(tmp_path, panel=panel)
    )
    expected = [
        (0.2, 3, 7, 0, 2, 2, 4),
        (0.2, 5, 0, 0, 9, 0, 0),
        (0.3, 3, 7, 0, 2, 1, 7),
        (0.3, 5, 1, 6, 2, 1, 1),
    ]
    expected += [
        (eps, min_samples, 7, 0, 2, 1, 7)
        for eps in (0.5, 0.8)
        for min_samples in (3, 5)
    ]
    assert_same_rows(
        result_df, expected + [(eps, 10, 0, 0, 9, 0, 0) for eps in clusters.SWEEP_RADII]
    )


def test_streaming_mean_bands_clamp_lower_bound_to_zero(spark, tmp_path):
    panel = [
        make_cases_report("A", SUNDAY, 1),
        make_cases_report("A", SUNDAY, 1),
        make_cases_report("B", SUNDAY, 10),
        make_cases_report("A", LATER, 7),
    ]
    panel += [
        make_cases_report("C", LATER, -1),
        make_cases_report("D", LATER, 5, population=None),
        make_cases_report("World", LATER, 9, continent=None),
    ]
    result_df = streams.stream_mean_bands(
        spark, create_data_folder(tmp_path, panel=panel)
    )
    std = math.sqrt(27)
    assert_same_rows(
        result_df, [(day(SUNDAY), 3, 4, std, 0, 4 + std), (day(LATER), 1, 7, 0, 7, 7)]
    )


def test_streaming_latest_features_rank_null_dates_last_and_break_ties_by_max_value(
    spark, tmp_path
):
    feature_a, feature_b, feature_c, *_ = FEATURE_COLUMNS
    panel = [
        make_report("A", None, **{feature_a: 1}),
        make_report("A", LATER, **{feature_a: 9, feature_b: 3}),
        make_report("A", LATER, **{feature_b: 2, feature_c: "n.d."}),
    ]
    panel += [make_report("A", SUNDAY, **dict.fromkeys(FEATURE_COLUMNS, 5))]
    panel += [
        make_report("B", None, **{feature_c: 4}),
        make_report(None, SUNDAY, **{feature_a: 1}),
    ]
    assert collect_sorted_rows(
        streams.stream_latest_features(spark, create_data_folder(tmp_path, panel=panel))
    ) == [
        ("A", 1, 3, 5, 5, 5, 5, day(LATER), True),
        ("B", None, None, 4, None, None, None, None, False),
    ]


def test_revision_equidistant_from_centroids_is_assigned_to_lower_group_number(
    spark, tmp_path
):
    # The z-scores are -1, 1, -1 and 1. Only the first two places contribute to a centroid.
    panel = [
        make_single_feature_report(code, value)
        for code, value in zip("ABCD", (0, 4, 0, 4))
    ]
    revisions = [
        make_revision(revision_id, LATER, "E", SUNDAY)
        | make_single_feature_report("E", value)
        for revision_id, value in ((1, 2), (1, 2), (2, -2), (3, None))
    ]
    groups = make_entries(("A", 5), ("B", 3), ("C", -1), ("A", 0))
    folder = create_data_folder(
        tmp_path, panel=panel, panel_revisions=revisions, place_groups=groups
    )
    result_df = streams.stream_cluster_assignment(spark, folder)
    assert_same_rows(result_df, [(1, "E", 3, 1), (2, "E", 5, 1), (3, "E", None, None)])


def test_distribution_requests_bin_scaled_values_and_summarize_raw_values(
    spark, tmp_path
):
    panel = [
        make_cases_report("A", SUNDAY, 2, population=2e6),
        make_cases_report("B", SUNDAY, 52),
        make_cases_report("World", SUNDAY, 102, continent=None),
    ]
    request_params = [("total_cases", day(SUNDAY)), ("total_cases", day(LATER))]
    request_params += [("Total_cases", day(SUNDAY)), ("total_cases", None)]
    requests = [
        make_request(request_id, "distribution", measure_name=name, anchor_date=date)
        for request_id, (name, date) in enumerate(request_params)
    ]
    folder = create_data_folder(
        tmp_path, panel=panel, view_requests=requests + requests[:1]
    )
    bin_counts = [int(bin_number in (1, 26, 50)) for bin_number in range(1, 51)]
    empty_or_invalid_rows = [
        (request_id, status, 0, *[None] * 8, [])
        for request_id, status in ((1, "empty"), (2, "invalid"), (3, "invalid"))
    ]
    expected = [
        (0, "ok", 3, 52, 52, 2, 102, 50, 100 / 3, 1, 102, bin_counts),
        *empty_or_invalid_rows,
    ]
    assert_same_rows(statistics.requested_histograms(spark, folder), expected)
    assert_same_rows(
        streams.stream_distribution_requests(spark, folder),
        [row[:-3] for row in expected],
    )
