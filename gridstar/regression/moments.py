"""Means and cross-products computed in one distributed pass: the sufficient statistics for any linear fit."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstar.regression.design import Feature


@dataclass(frozen=True)
class Moments:
    """Row count, feature ``means`` and ``scatter`` matrix (the sums of products of deviations from the means)."""

    features: list[Feature]
    count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[Feature]) -> "Moments | None":
        """Compute the moments over all rows, or return None if ``df`` is empty.

        Values are shifted by a reference row, so large means lose no precision and a constant becomes exactly 0.
        """
        reference_row = df.select(
            F.expr(f"array({', '.join(feature.sql for feature in features)})")
        ).first()
        if reference_row is None:
            return None
        shifted_sql = ", ".join(
            f"{feature.sql} - double('{value}')"
            for feature, value in zip(features, reference_row[0])
        )
        vectors = df.select(
            array_to_vector(F.expr(f"array(1D, {shifted_sql})")).alias("vector")
        )
        matrix = RowMatrix(
            MLUtils.convertVectorColumnsFromML(vectors), numCols=len(features) + 1
        )
        gramian = matrix.computeGramianMatrix().toArray()
        if not np.isfinite(gramian).all():
            raise ValueError("a feature holds an infinite value or NaN")
        count, sums = gramian[0, 0], gramian[0, 1:]
        scatter = gramian[1:, 1:] - np.outer(sums, sums) / count
        return cls(
            list(features), round(count), reference_row[0] + sums / count, scatter
        )

    def restricted(self, features: Sequence[Feature]) -> "Moments":
        """Return the moments of a subset of the features, in the order given."""
        indices = [self.features.index(feature) for feature in features]
        return Moments(
            list(features),
            self.count,
            self.means[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def stand_in(self) -> np.ndarray:
        """Return a square matrix with the same Gramian as the design matrix (a column of ones plus the features).

        Without its first row and column, it has the same Gramian as the centered features.
        """
        norms = np.sqrt(np.diag(self.scatter).clip(0))
        scale = np.where(norms > 0, norms, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.scatter / np.outer(scale, scale)
        )
        matrix = np.zeros((len(self.features) + 1,) * 2)
        matrix[0] = np.sqrt(self.count) * np.append(1, self.means)
        matrix[1:, 1:] = (
            np.sqrt(np.where(eigenvalues > 1e-13, eigenvalues, 0))[:, None]
            * eigenvectors.T
            * norms
        )
        return matrix
