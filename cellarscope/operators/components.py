"""Principal component analysis (PCA): all components of a table, or the first per group."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.geometry import (
    Features,
    dot,
    element_exprs,
    should_inline_sql,
    vector,
)
from cellarscope.functions.sql_text import quoted
from cellarscope.operators.blocks import to_point_matrix
from cellarscope.operators.covariance import (
    Covariance,
    shift_to_origin,
    covariance,
    moments_from_sums,
    product_sums,
)
from cellarscope.operators.joins import GroupTable
from cellarscope.runtime import create_local_df
from cellarscope.schema import build_ddl

# Loadings this close in magnitude are treated as tied when choosing a component's sign.
_SIGN_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Components:
    """The unit eigenvectors of a covariance matrix, sorted by descending eigenvalue.

    Signs are normalized so that each component's largest-magnitude loading is positive. One fit
    holds all components, so the 2-D projection is a prefix of the 3-D one. Fitting on fewer than
    two rows yields no components.

    Attributes:
        vectors: One component per row.
    """

    features: Features
    n: int
    mean: np.ndarray
    eigenvalues: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, cov: Covariance) -> "Components":
        """Compute the components by eigendecomposition of a covariance matrix."""
        if cov.n < 2:
            return cls(cov.features, cov.n, cov.mean, np.empty(0), cov.matrix[:0])
        return cls(cov.features, cov.n, cov.mean, *_eigendecompose(cov.matrix))

    @property
    def exist(self) -> bool:
        """Whether there were enough rows to compute components."""
        return self.n >= 2

    def scores(self, k: int) -> dict[str, Column]:
        """Return uncentred scores ``pc1`` to ``pc<k>``, or nulls if there are no components."""
        names = [f"pc{component}" for component in range(1, k + 1)]
        if not self.exist:
            return dict.fromkeys(names, F.lit(None).cast("double"))
        if k > len(self.vectors):
            raise ValueError(f"There are only {len(self.vectors)} components, not {k}")
        vectors = self.vectors[:k]
        if should_inline_sql(self.features, k):
            return {
                name: dot(self.features, weights)
                for name, weights in zip(names, vectors)
            }
        products = _batch_dot_products(vector(self.features), vectors, names)
        return {name: products[name] for name in names}

    def project(self, df: DataFrame, k: int) -> DataFrame:
        """Add the :meth:`scores` columns. The result is empty if there are no components."""
        return df.filter(F.lit(self.exist)).withColumns(self.scores(k))

    def residual(self, k: int) -> Column:
        """Return a centred row's squared reconstruction error using the top k components."""
        discarded = self.vectors[k:]
        residuals = [
            dot(self.features, vec) - float(vec @ self.mean) for vec in discarded
        ]
        return sum((error * error for error in residuals), F.lit(0.0))

    def loadings_table(self, spark: SparkSession, k: int) -> DataFrame:
        """Return the ``loading`` and ``eigenvalue`` per 1-based ``component`` and ``feature``."""
        rows = [
            (index + 1, feature, loading, self.eigenvalues[index])
            for index, loadings in enumerate(self.vectors[:k])
            for feature, loading in zip(self._feature_names(), loadings)
        ]
        schema = "component int, feature string, loading double, eigenvalue double"
        return create_local_df(spark, rows, schema)

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return eigenvalues and explained variance ratios (null if total variance is zero)."""
        cumsum = np.cumsum(self.eigenvalues)
        rows = []
        for component, (value, cumulative) in enumerate(
            zip(self.eigenvalues, cumsum), start=1
        ):
            ratios = (
                (value / cumsum[-1], cumulative / cumsum[-1])
                if cumsum[-1]
                else (None, None)
            )
            rows.append((component, value, *ratios))
        schema = (
            "component int, eigenvalue double, share double, cumulative_share double"
        )
        return create_local_df(spark, rows, schema)

    def _feature_names(self) -> Sequence[str]:
        is_array = isinstance(self.features, str)
        return (
            element_exprs(self.features, len(self.mean)) if is_array else self.features
        )


def fit_components(df: DataFrame, features: Features) -> Components:
    """Fit PCA in a single pass over the table. The features must be finite."""
    return Components.of(covariance(df, features))


def first_component_per_group(
    df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Return each group's ``n``, top ``eigenvalue``, variance ``share`` and feature loadings.

    Groups of identical rows have no principal direction and are excluded. Rows are centred on
    their group mean and partially aggregated before the shuffle, so no task holds a whole group.
    """
    dim = len(features)
    columns = [F.col(quoted(name)) for name in features]
    stats_df = df.groupBy(key).agg(
        F.count("*").alias("n_total"),
        F.array(*map(F.avg, columns)).alias("_mean"),
        (F.array(*map(F.min, columns)) != F.array(*map(F.max, columns))).alias(
            "_varies"
        ),
    )
    joined_df = GroupTable(stats_df.filter("_varies").drop("_varies"), key).attach(df)
    offsets = shift_to_origin(joined_df, features, element_exprs("_mean", dim))
    sums = offsets.groupBy(key).agg(
        F.count("*").alias("n"), product_sums(features).alias("sums")
    )
    names = ["eigenvalue", "share", *features]

    @F.arrow_udf(build_ddl(names, "double"))
    def first_component(batch: pa.Array) -> pa.Array:
        values, vectors = _eigendecompose(
            moments_from_sums(to_point_matrix(batch), dim)[2]
        )
        variance_ratio = values[:, 0] / values.sum(axis=1)
        return pa.StructArray.from_arrays(
            [values[:, 0], variance_ratio, *vectors[:, 0].T], names
        )

    return sums.select(key, "n", first_component("sums").alias("first")).select(
        key, "n", "first.*"
    )


def _eigendecompose(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and sign-normalized row eigenvectors of a matrix or stack."""
    values, column_vectors = np.linalg.eigh(matrices)
    vectors = column_vectors[..., ::-1].swapaxes(-1, -2)
    magnitudes = np.abs(vectors)
    is_largest = magnitudes >= magnitudes.max(axis=-1, keepdims=True) - _SIGN_TOLERANCE
    dominant = np.take_along_axis(
        vectors, is_largest.argmax(axis=-1, keepdims=True), axis=-1
    )
    return np.maximum(values[..., ::-1], 0.0), vectors * np.sign(dominant)


def _batch_dot_products(
    points: Column, vectors: np.ndarray, names: list[str]
) -> Column:
    @F.arrow_udf(build_ddl(names, "double"))
    def compute_dot_products(batch: pa.Array) -> pa.Array:
        # Sum feature by feature so equal rows get equal scores, which BLAS does not guarantee.
        terms = map(np.outer, vectors.T, to_point_matrix(batch).T)
        return pa.StructArray.from_arrays(list(sum(terms)), names)

    return compute_dot_products(points)
