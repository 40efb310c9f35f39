"""Feature standardisation and principal component analysis (PCA), both computed from a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

_COMPONENT_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "feature": pa.string(),
        "loading": pa.float64(),
        "explained_variance": pa.float64(),
        "explained_ratio": pa.float64(),
    }
)
# Relative differences below this threshold are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureSpace:
    """The means and population covariance matrix of a small set of non-null numeric columns."""

    features: Sequence[str]
    rows: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def measure(cls, df: DataFrame, features: Sequence[str]) -> "FeatureSpace":
        upper_indices = np.triu_indices(len(features))
        mean_exprs = ", ".join(f"coalesce(avg(`{name}`), 0D)" for name in features)
        covariance_exprs = ", ".join(
            f"coalesce(covar_pop(`{features[i]}`, `{features[j]}`), 0D)"
            for i, j in zip(*upper_indices)
        )
        num_rows, means, upper_values = df.selectExpr(
            "count(*)", f"array({mean_exprs})", f"array({covariance_exprs})"
        ).first()
        covariance = np.zeros((len(features), len(features)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_values
        return cls(features, num_rows, np.array(means), covariance)

    def standardized(self) -> dict[str, Column]:
        """Scale each feature to zero mean and unit population standard deviation. Constant features become 0."""
        return dict(zip(self.features, map(expr, self._centred_times(self._scales()))))

    def coordinates(self, num_components: int) -> dict[str, Column]:
        """Project the standardised features onto the principal components, as columns ``pc1``, ``pc2``, etc."""
        _, eigenvectors = self._eigenpairs()
        return {
            f"pc{component}": expr(
                " + ".join(self._centred_times(eigenvector * self._scales()))
            )
            for component, eigenvector in enumerate(
                eigenvectors[:num_components], start=1
            )
        }

    def components(self, spark: SparkSession, num_components: int) -> DataFrame:
        """Return one row per component and feature, with the loading and explained variance."""
        variances, eigenvectors = self._eigenpairs()
        explained_ratios = variances / (variances.sum() or 1.0)
        records = [
            dict(
                zip(
                    _COMPONENT_SCHEMA.names,
                    (
                        index + 1,
                        feature,
                        loading,
                        variances[index],
                        explained_ratios[index],
                    ),
                )
            )
            for index in range(num_components if self.rows > 1 else 0)
            for feature, loading in zip(self.features, eigenvectors[index])
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, _COMPONENT_SCHEMA))

    def _scales(self) -> np.ndarray:
        stddevs = np.sqrt(np.diag(self.covariance).clip(min=0))
        has_variance = stddevs > _NOISE_TOLERANCE * np.abs(self.means)
        return np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=has_variance)

    def _centred_times(self, factors: np.ndarray) -> list[str]:
        terms = zip(self.features, self.means.tolist(), factors.tolist())
        return [
            f"(`{name}` - {mean!r}D) * {factor!r}D" if factor else "0D"
            for name, mean, factor in terms
        ]

    def _eigenpairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the eigenvalues (sample variances) in descending order, and their eigenvectors.

        Each eigenvector's sign is chosen so that its largest-magnitude loading is positive.
        """
        scales = self._scales()
        correlation = self.covariance * np.outer(scales, scales)
        variances, eigenvector_columns = np.linalg.eigh(
            correlation * self.rows / max(self.rows - 1, 1)
        )
        eigenvectors = eigenvector_columns.T[::-1]
        magnitudes = np.abs(eigenvectors)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - _NOISE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(eigenvectors[np.arange(len(eigenvectors)), max_indices])
        return variances[::-1].clip(min=0), eigenvectors * signs[:, None]
