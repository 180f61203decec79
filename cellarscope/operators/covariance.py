"""Mean vector and covariance matrix of a table, computed in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.geometry import Features, array_from_exprs, vector
from cellarscope.functions.sql_text import number, quoted
from cellarscope.operators.blocks import pack_blocks
from cellarscope.operators.scaling import RobustScaler
from cellarscope.runtime import create_local_df

# More features require over 100 sums, at which point Spark disables whole-stage codegen.
_MAX_COMPILED_FEATURES = 12
_ORIGIN_CANDIDATES = 15


@dataclass(frozen=True, eq=False)
class Covariance:
    """The sample covariance (divisor n - 1) of n rows. The matrix is all zeros if n < 2."""

    features: Features
    n: int
    mean: np.ndarray
    matrix: np.ndarray

    def scaled_by(self, scaler: RobustScaler) -> "Covariance":
        """Return the covariance of the scaled features without rescanning the table."""
        matrix = scaler.scale(scaler.scale(self.matrix).T)
        return Covariance(self.features, self.n, scaler.scale(self.mean), matrix)

    def pairs_table(self, spark: SparkSession) -> DataFrame:
        """Return ``n``, ``covariance`` and ``correlation`` for every ordered pair of features.

        Both statistics are null if n < 2. Correlation is also null if either feature is constant.
        """
        stddevs = np.sqrt(self.matrix.diagonal())
        rows = []
        for (i, feature_a), (j, feature_b) in product(
            enumerate(self.features), repeat=2
        ):
            value = self.matrix[i, j]
            scale = stddevs[i] * stddevs[j]
            cov = value if self.n >= 2 else None
            corr = np.clip(value / scale, -1, 1) if scale else None
            rows.append((feature_a, feature_b, self.n, cov, corr))
        schema = "feature_a string, feature_b string, n bigint, covariance double"
        return create_local_df(spark, rows, f"{schema}, correlation double")


def covariance(df: DataFrame, features: Features) -> Covariance:
    """Compute the sample covariance of the features, which must be finite.

    Values are shifted to an origin within the data range before summing products. This avoids
    catastrophic cancellation when a feature's spread is tiny relative to its mean, and gives
    constant features a variance of exactly 0.
    """
    origin = _estimate_origin(df, features)
    if not isinstance(features, str) and len(features) <= _MAX_COMPILED_FEATURES:
        shifted_df = shift_to_origin(df, features, [number(value) for value in origin])
        sums = np.array(shifted_df.agg(product_sums(features)).first()[0], dtype=float)
    else:
        sums = _product_sums_by_block(df, features, origin)
    n, shifted_mean, matrix = moments_from_sums(np.nan_to_num(sums), len(origin))
    return Covariance(features, int(n), origin + shifted_mean, matrix)


def shift_to_origin(
    df: DataFrame, features: Sequence[str], origin: Sequence[str]
) -> DataFrame:
    """Subtract ``origin``, given as one SQL expression per feature, from the feature columns."""
    # Non-nullable offsets avoid null checks in every product.
    offsets = [
        f"coalesce({quoted(name)} - {expr}, 0)" for name, expr in zip(features, origin)
    ]
    return df.withColumns(dict(zip(features, map(F.expr, offsets))))


def product_sums(features: Sequence[str]) -> Column:
    """Build an aggregate of the summed outer products of (1, x), as a row-major upper triangle."""
    factors = ["1D", *map(quoted, features)]
    return array_from_exprs(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )


def moments_from_sums(
    sums: np.ndarray, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from an array of product sums or a stack of them."""
    rows, columns = np.triu_indices(dim + 1)
    gram = np.zeros((*sums.shape[:-1], dim + 1, dim + 1))
    gram[..., rows, columns] = gram[..., columns, rows] = sums
    n, totals = gram[..., :1, :1], gram[..., :1, 1:]
    scatter = gram[..., 1:, 1:] - totals.swapaxes(-1, -2) * totals / np.maximum(n, 1)
    mean = totals / np.maximum(n, 1)
    return n[..., 0, 0], mean[..., 0, :], scatter / np.maximum(n - 1, 1)


def _estimate_origin(df: DataFrame, features: Features) -> np.ndarray:
    """Return the per-feature median of a few rows. Any typical value works as the origin."""
    points = [row[0] for row in df.select(vector(features)).take(_ORIGIN_CANDIDATES)]
    if not points:
        return np.zeros(0 if isinstance(features, str) else len(features))
    return np.sort(np.array(points, dtype=float), axis=0)[len(points) // 2]


def _product_sums_by_block(
    df: DataFrame, features: Features, origin: np.ndarray
) -> np.ndarray:
    upper_indices = np.triu_indices(len(origin) + 1)

    def sum_products(points: np.ndarray) -> np.ndarray:
        factors = np.column_stack([np.ones(len(points)), points - origin])
        return (factors.T @ factors)[upper_indices]

    return pack_blocks(df, features).total(sum_products, upper_indices[0].shape)
