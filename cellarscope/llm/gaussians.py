"""SQL expressions for moments and Mahalanobis distances, with supporting linear algebra."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np


def moment_sums(values: Sequence[str]) -> str:
    """Build SQL that aggregates the count, sums and sums of products into an additive array."""
    products = [
        f"{values[i]} * {values[j]}" for i, j in zip(*np.tril_indices(len(values)))
    ]
    return (
        "array("
        + ", ".join(f"sum({term})" for term in ["1D", *values, *products])
        + ")"
    )


def mean_and_covariance(
    sums: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix from a :func:`moment_sums` array."""
    mean = sums[1 : n_features + 1] / sums[0]
    products = np.empty((n_features, n_features))
    rows, columns = np.tril_indices(n_features)
    products[rows, columns] = products[columns, rows] = sums[n_features + 1 :] / sums[0]
    return mean, products - np.outer(mean, mean)


def inverse_cholesky(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the inverse Cholesky factor (row-major lower triangle) and log det(covariance)."""
    factor = np.linalg.cholesky(covariance)
    lower_triangle = np.linalg.inv(factor)[np.tril_indices(len(factor))]
    return lower_triangle, 2 * float(np.log(np.diag(factor)).sum())


def squared_mahalanobis(
    values: Sequence[str], center: Sequence[str], lower_triangle: Sequence[str]
) -> str:
    """Build SQL for the squared Mahalanobis distance from :func:`inverse_cholesky` SQL entries."""
    whitened = [[] for _ in values]
    for entry, i, j in zip(lower_triangle, *np.tril_indices(len(values))):
        whitened[i].append(f"{entry} * ({values[j]} - ({center[j]}))")
    return " + ".join(f"pow({' + '.join(terms)}, 2)" for terms in whitened)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return a chi-square quantile using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_normal(dof).inv_cdf(probability) ** 3


def consistency_factor(fraction: float, dof: int) -> float:
    """Return the ratio of a Gaussian's covariance to that of its central ``fraction``."""
    if fraction >= 1:
        return 1.0
    cutoff = chi_square_quantile(fraction, dof)
    return fraction / _wilson_hilferty_normal(dof + 2).cdf(
        (cutoff / (dof + 2)) ** (1 / 3)
    )


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    variance = 2 / (9 * dof)
    return NormalDist(1 - variance, variance**0.5)
