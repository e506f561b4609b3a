"""Principal component analysis (PCA) of standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyfield.functions.numbers import standardized_weighted_sum
from tallyfield.operators.matrices import compute_moments
from tallyfield.sources.tables import create_local_df


@dataclass(frozen=True)
class PcaFit:
    """Training means and scales, plus the loadings and explained variance ratio of each retained component."""

    features: list[str]
    means: list[float]
    scales: list[float]
    loadings: list[list[float]]
    shares: list[float]

    def scores(self, prefix: str) -> dict[str, str]:
        """Return a SQL expression for each component's score, keyed ``<prefix>1``, ``<prefix>2`` and so on."""
        return {
            f"{prefix}{component}": standardized_weighted_sum(
                self.features, self.means, self.scales, weights
            )
            for component, weights in enumerate(self.loadings, 1)
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per component and feature."""
        rows = [
            (
                component,
                *feature_fields,
                self.shares[component - 1],
                sum(self.shares[:component]),
            )
            for component, weights in enumerate(self.loadings, 1)
            for feature_fields in zip(self.features, self.means, self.scales, weights)
        ]
        stats_schema = "mean DOUBLE, scale DOUBLE, loading DOUBLE, variance_share DOUBLE, cumulative_share DOUBLE"
        return create_local_df(
            spark, rows, f"component INT, feature STRING, {stats_schema}"
        )


def fit_pca(df: DataFrame, features: Sequence[str], variance_kept: float) -> PcaFit:
    """Fit the fewest components that explain ``variance_kept`` of the variance, or none if every column is constant.

    Each component's sign is chosen so that its largest loading is positive, which keeps scores comparable across fits.
    """
    features = sorted(features)
    moments = compute_moments(df, features)
    variances, eigenvectors = np.linalg.eigh(moments.correlation)
    loadings, variance_ratios = [], []
    for variance, eigenvector in zip(variances[::-1], eigenvectors.T[::-1]):
        if variance <= 0 or sum(variance_ratios) >= variance_kept:
            break
        loadings.append(
            (
                eigenvector
                * np.sign(eigenvector[np.abs(eigenvector).round(12).argmax()])
            ).tolist()
        )
        variance_ratios.append(float(variance / variances.sum()))
    return PcaFit(
        features,
        moments.mean.tolist(),
        moments.scale.tolist(),
        loadings,
        variance_ratios,
    )
