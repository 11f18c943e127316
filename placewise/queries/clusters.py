"""Queries for feature tables, clustering models, and profiles of the manually curated groups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.columns import FEATURE_COLUMNS, LABEL_FEATURE_COLUMNS
from placewise.jobs import clustering
from placewise.operators import features
from placewise.operators.clustering import density, over_time, profiles, silhouette
from placewise.operators.clustering.agreement import compute_agreement_metrics
from placewise.operators.clustering.kmeans import refit_from_centres
from placewise.operators.clustering.study import METHODS, ClusterAnalysis, Method
from placewise.operators.groups import deduplicate_assignments
from placewise.plans.checkpoints import new_scratch_dir
from placewise.plans.parallel import run_concurrently
from placewise.sources.datasets import (
    read_panel_for_dates,
    read_study_dates,
    read_table,
    read_wide_panel,
)

K = 4
SWEEP_RADII = (0.2, 0.3, 0.5, 0.8)
SWEEP_MIN_SAMPLES = (3, 5, 10)

# Analysts also request `hospital_beds`, which is missing from the exports.
REQUESTED_FEATURES = (*LABEL_FEATURE_COLUMNS, "hospital_beds")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw and standardized features for each place with no missing features."""
    return features.prepare_features(read_wide_panel(spark, data_dir)).points.drop(
        "vector"
    )


def feature_table_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features from each study date's reports, standardized per date."""
    points_df, _ = _load_study_date_points(spark, data_dir)
    return points_df.drop("vector")


def feature_table_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature table that retains incomplete places by imputing missing values with the feature's median."""
    return features.prepare_features(
        read_wide_panel(spark, data_dir), impute=True, keep=()
    ).points.drop("vector")


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested features exist and how many places each would exclude from clustering."""
    return features.compute_feature_coverage(
        read_wide_panel(spark, data_dir), REQUESTED_FEATURES
    )


def cluster_report_kmeans_fixed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full cluster report for k-means with four clusters."""
    return _build_cluster_report(spark, data_dir, Method("kmeans", K), out)


def cluster_report_kmeans_auto(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full cluster report for k-means with k selected by silhouette score."""
    return _build_cluster_report(spark, data_dir, Method("kmeans"), out)


def cluster_report_mixture(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full cluster report for a four-component Gaussian mixture model (GMM)."""
    return _build_cluster_report(spark, data_dir, Method("gmm", K), out)


def cluster_report_dbscan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full cluster report for DBSCAN, which labels outlier places as noise."""
    return _build_cluster_report(spark, data_dir, Method("dbscan"), out)


def cluster_report_last_study_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the full cluster report for k-means with four clusters, using only the last study date's reports."""
    last_date = read_study_dates(spark, data_dir).agg(F.max("date")).first()[0]
    panel_df = read_panel_for_dates(spark, data_dir).filter(
        F.lit(last_date is not None)
    )
    return clustering.cluster_report(
        panel_df,
        Method("kmeans", K),
        out or new_scratch_dir(spark, "kmeans"),
        date=last_date,
    )


def compare_cluster_methods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare the number of clusters found by k-means, GMM and DBSCAN with default parameters."""
    analysis = ClusterAnalysis(
        features.prepare_features(read_wide_panel(spark, data_dir), keep=["iso_code"])
    )
    return clustering.compare_methods(
        analysis, out or new_scratch_dir(spark, "methods")
    )


def cluster_method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between k-means, GMM and DBSCAN cluster assignments with default parameters."""
    analysis = _build_cluster_analysis(spark, data_dir)
    configs = [Method(name) for name in METHODS]
    models = run_concurrently(
        spark, *(partial(analysis.model, config) for config in configs)
    )
    labelled_df = (
        analysis.table.points
        if all(map(analysis.can_fit, configs))
        else analysis.table.points.limit(0)
    )
    for name, model in zip(METHODS, models):
        labelled_df = model.assign(labelled_df).withColumnRenamed("cluster", name)
    return compute_agreement_metrics(labelled_df, METHODS)


def inertia_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means inertia (within-cluster sum of squares) for k from 1 to 8, for an elbow plot."""
    return _build_cluster_analysis(spark, data_dir).inertia_curve()


def select_k_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score for k from 2 to 8 and flag the best k."""
    return _build_cluster_analysis(spark, data_dir).silhouette_curve()


def select_k_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select k by applying the elbow method to the inertia curve."""
    return _build_cluster_analysis(spark, data_dir).elbow_choice()


def mixture_auto_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's GMM membership probabilities, with k selected by k-means silhouette score."""
    analysis = _build_cluster_analysis(spark, data_dir)
    k = analysis.best_k()
    selection_cols = {
        "k": F.lit(k),
        "kmeans_silhouette": F.lit(analysis.k_scores().get(k)).cast("double"),
    }
    return (
        analysis.assigned(Method("gmm"))
        .withColumns(selection_cols)
        .select("location", *selection_cols, "cluster", "memberships")
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each place onto the first two principal components; return no rows for fewer than two places."""
    analysis = _build_cluster_analysis(spark, data_dir)
    points_df = (
        analysis.table.points
        if analysis.table.count >= 2
        else analysis.table.points.limit(0)
    )
    return (
        analysis.projection()
        .apply(points_df)
        .select("location", "pc1", "pc2", "pc1_share", "pc2_share")
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the first two principal components, for interpreting the scatter plot."""
    analysis = _build_cluster_analysis(spark, data_dir)
    return analysis.projection().loadings(spark, analysis.table.features).dropna()


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score per curated group and feature, for the heat map."""
    table = _load_grouped_features(spark, data_dir)
    return profiles.compute_centroids(table.points, table.features)


def cluster_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and rank the features that distinguish each curated group from the overall mean."""
    table = _load_grouped_features(spark, data_dir)
    return profiles.compute_feature_contrasts(table.points, table.scaling)


def cluster_sample_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five places of each curated group as examples, with the group size."""
    points_df = _load_grouped_features(spark, data_dir).points
    cluster_sizes_df = (
        points_df.groupBy("cluster").count().withColumnRenamed("count", "n_members")
    )
    return profiles.sample_members(points_df).join(cluster_sizes_df, "cluster")


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a text label for each curated group from all features covered by the labelling rules."""
    table = _load_grouped_features(spark, data_dir, LABEL_FEATURE_COLUMNS)
    return profiles.labels(table.points, table.scaling)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full profile for each curated group."""
    table = _load_grouped_features(spark, data_dir)
    return profiles.build_cluster_profiles(table.points, table.scaling)


def silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's exact silhouette score, ranked within its curated group."""
    return silhouette.compute_silhouette_profile(
        _load_grouped_features(spark, data_dir).points
    )


def kmeans_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's exact silhouette score for four k-means clusters, to identify poor assignments."""
    return silhouette.compute_silhouette_profile(
        _build_cluster_analysis(spark, data_dir).assigned(Method("kmeans", K))
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each curated group's silhouette score in time linear in the number of places."""
    return silhouette.estimate_cluster_silhouettes(
        _load_grouped_features(spark, data_dir).points
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the curated groups' centroids so that cluster IDs stay consistent."""
    points_df, initial_centres = clustering.group_centres(
        _load_place_features(spark, data_dir), _load_group_assignments(spark, data_dir)
    )
    return refit_from_centres(points_df, initial_centres).select(
        "location", "start_group", "cluster", "distance"
    )


def kmeans_by_study_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit four k-means clusters per study date, to track how the clusters change during the epidemic."""
    points_df, num_features = _load_study_date_points(spark, data_dir)
    return clustering.kmeans_over_time(
        points_df, num_features, K, out or new_scratch_dir(spark, "kmeans")
    )


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's cluster on consecutive study dates, with cluster IDs aligned across dates."""
    points_df, num_features = _load_study_date_points(spark, data_dir)
    centres = over_time.fit_centres_by_date(points_df, num_features, K)
    return over_time.transitions(
        over_time.assign_clusters_by_date(points_df, num_features, centres), K
    )


def inertia_by_study_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia curve per study date, to check whether the number of clusters changes over time."""
    return over_time.compute_inertia_by_date(*_load_study_date_points(spark, data_dir))


def select_k_by_study_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each study date, compute the mean silhouette score for k from 2 to 8 and flag the best k."""
    return over_time.DailyClusterAnalysis(
        *_load_study_date_points(spark, data_dir)
    ).silhouette_curves()


def compare_methods_by_study_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compare k-means, GMM and DBSCAN results on each study date, with k selected per date."""
    panel_df = read_panel_for_dates(spark, data_dir)
    dates_df = read_study_dates(spark, data_dir)
    return clustering.compare_methods_on(
        panel_df, dates_df, out or new_scratch_dir(spark, "methods")
    )


def mixture_by_study_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's membership probabilities from a four-component GMM fitted per study date."""
    assignments_df = over_time.fit_mixtures_by_date(
        *_load_study_date_points(spark, data_dir), K
    )
    return assignments_df.select(
        "date", "location", "iso_code", *FEATURE_COLUMNS, "cluster", "memberships"
    )


def dbscan_by_study_date(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count DBSCAN clusters and noise points per study date."""
    points_df, num_features = _load_study_date_points(spark, data_dir)
    dates_df = read_study_dates(spark, data_dir)
    return clustering.dbscan_over_time(
        points_df, num_features, dates_df, out or new_scratch_dir(spark, "dbscan")
    )


def dbscan_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters and noise points over a grid of radii and minimum sample counts, for tuning DBSCAN."""
    table = _load_place_features(spark, data_dir)
    return density.sweep_dbscan(
        table.points, len(table.features), SWEEP_RADII, SWEEP_MIN_SAMPLES
    ).drop("n_points")


def dbscan_noise_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places DBSCAN labels as noise, with their outlier distance and most extreme feature."""
    analysis = _build_cluster_analysis(spark, data_dir)
    return density.describe_noise(
        analysis.assigned(Method("dbscan")), analysis.table.features
    )


def _load_place_features(spark: SparkSession, data_dir: str) -> features.FeatureTable:
    return features.prepare_features(read_wide_panel(spark, data_dir), keep=())


def _load_group_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_assignments(read_table(spark, data_dir, "place_groups"))


def _load_grouped_features(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = FEATURE_COLUMNS
) -> features.FeatureTable:
    panel_df = read_wide_panel(spark, data_dir)
    return features.prepare_features(
        panel_df, names, assignment=_load_group_assignments(spark, data_dir), keep=()
    )


def _load_study_date_points(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the feature points for all study dates and the feature vector length."""
    panel_df = read_panel_for_dates(spark, data_dir)
    feature_names = features.get_available_features(panel_df, FEATURE_COLUMNS)
    return features.prepare_features_by_date(
        panel_df, read_study_dates(spark, data_dir), feature_names
    ), len(feature_names)


def _build_cluster_analysis(spark: SparkSession, data_dir: str) -> ClusterAnalysis:
    return ClusterAnalysis(_load_place_features(spark, data_dir))


def _build_cluster_report(
    spark: SparkSession, data_dir: str, method: Method, out: str | None
) -> DataFrame:
    out = out or new_scratch_dir(spark, method.name)
    return clustering.cluster_report(read_wide_panel(spark, data_dir), method, out)
