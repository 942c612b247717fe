"""Ordinary least squares regression for a small number of features, using a single aggregation pass."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative variation below this threshold is treated as floating-point noise.
_EPSILON = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. If ``unique`` is false, other coefficients would fit the data equally well."""

    intercept: float
    coefficients: dict[str, float]
    n: int
    rmse: float
    unique: bool

    def predict(self) -> Column:
        """Return the prediction expression, referencing the feature columns by name."""
        return sum(
            (F.col(name) * weight for name, weight in self.coefficients.items()),
            F.lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearFit | None:
    """Fit a linear model with an intercept, dropping rows with missing values. Return None if no rows remain.

    Spark computes the means and covariances, leaving one equation per feature to solve on the driver.
    """
    columns = [*features, target]
    n, means, covariances = (
        df.dropna(subset=columns)
        .select(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(
                *(
                    F.covar_pop(left, right)
                    for left, right in combinations_with_replacement(columns, 2)
                )
            ),
        )
        .first()
    )
    if not n:
        return None
    means = np.array(means)
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = covariances
    covariance += np.triu(covariance, 1).T

    stddevs = np.sqrt(np.abs(covariance.diagonal()[:-1]))
    has_variance = stddevs > _EPSILON * np.abs(means[:-1])
    scale = np.divide(1, stddevs, out=np.zeros(len(features)), where=has_variance)
    correlation = covariance[:-1, :-1] * np.outer(scale, scale)
    solution, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[:-1, -1] * scale, rcond=_EPSILON
    )
    weights = solution * scale
    return LinearFit(
        intercept=float(means[-1] - weights @ means[:-1]),
        coefficients=dict(zip(features, weights.tolist())),
        n=n,
        rmse=math.sqrt(max(covariance[-1, -1] - weights @ covariance[:-1, -1], 0)),
        unique=bool(rank == len(features)),
    )
