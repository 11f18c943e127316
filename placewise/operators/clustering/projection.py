"""Principal component analysis (PCA) for plotting points in two dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.plans.arrays import create_small_dataframe


@dataclass(frozen=True)
class PCAProjection:
    """A fitted PCA projection, centred on `mean`, with one unit vector per row of `axes`.

    `shares` holds each component's explained variance ratio, or None if the total variance is 0.
    """

    mean: np.ndarray
    axes: np.ndarray
    shares: Sequence[float | None]

    def apply(self, points: DataFrame) -> DataFrame:
        """Add coordinates `pc1`, `pc2`, ... and the constant columns `pc1_share`, `pc2_share`, ..."""
        columns = {}
        for component, (axis, variance_ratio) in enumerate(
            zip(self.axes.tolist(), self.shares), start=1
        ):
            terms = (
                f"(vector[{i}] - {mean!r}D) * {loading!r}D"
                for i, (mean, loading) in enumerate(zip(self.mean.tolist(), axis))
            )
            columns[f"pc{component}"] = F.expr(" + ".join(terms))
            columns[f"pc{component}_share"] = F.lit(variance_ratio).cast("double")
        return points.withColumns(columns)

    def loadings(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the PCA loadings, with one row per `component` (1-based) and `feature`."""
        rows = [
            (component, feature, loading, variance_ratio)
            for component, (axis, variance_ratio) in enumerate(
                zip(self.axes.tolist(), self.shares), start=1
            )
            for feature, loading in zip(features, axis)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "component int, feature string, loading double, variance_share double",
        )


def fit_pca(
    points: DataFrame, dimensions: int, num_components: int = 2
) -> PCAProjection:
    """Fit PCA from the covariance matrix, which is computed in a single aggregation.

    Each axis is signed so that its largest absolute loading (the first, on ties) is positive. Components
    beyond the number of dimensions are zero.
    """
    upper_indices = np.triu_indices(dimensions)
    means_sql = ", ".join(f"avg(vector[{i}])" for i in range(dimensions))
    covariances_sql = ", ".join(
        f"covar_pop(vector[{i}], vector[{j}])" for i, j in zip(*upper_indices)
    )
    moments = points.selectExpr(
        f"array({means_sql})", f"array({covariances_sql})"
    ).first()
    mean, upper_values = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = np.zeros((dimensions, dimensions))
    covariance[upper_indices] = upper_values

    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    axes = np.zeros((num_components, dimensions))
    variances = np.zeros(num_components)
    for component in range(min(num_components, dimensions)):
        axis = eigenvectors[:, -1 - component]
        max_abs_index = np.argmax(np.abs(axis) > np.abs(axis).max() - 1e-9)
        axes[component], variances[component] = axis * np.sign(
            axis[max_abs_index]
        ), max(eigenvalues[-1 - component], 0)
    total_variance = covariance.trace()
    return PCAProjection(
        mean,
        axes,
        (
            (variances / total_variance).tolist()
            if total_variance > 0
            else [None] * num_components
        ),
    )
