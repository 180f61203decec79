"""Cluster model that assigns each row to its nearest centroid."""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import (
    Features,
    should_inline_sql,
    argmin_label,
    min_of_columns,
    squared_distance,
    vector,
)
from cellarscope.functions.sql_text import quoted
from cellarscope.functions.validity import is_finite
from cellarscope.operators.blocks import to_point_matrix
from cellarscope.operators.kernels import nearest
from cellarscope.operators.scaling import RobustScaler


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centroids, indexed from 0, with an optional feature scaler.

    Attributes:
        features: Numeric column names, or the name of a single array column.
        centers: A (k, d) array of centroids, in scaled units if a scaler is set.
        scaler: Applied to the features before computing distances.
    """

    features: Features
    centers: np.ndarray
    scaler: RobustScaler | None = None

    @property
    def k(self) -> int:
        """The number of centroids, or 0 if the model was fitted on empty input."""
        return len(self.centers)

    def with_centers(self, centers: np.ndarray) -> "ClusterModel":
        """Return a copy of the model with new centroids in the same feature space."""
        return replace(self, centers=centers)

    def scaled_by(self, scaler: RobustScaler) -> "ClusterModel":
        """Return a model in the scaler's feature space. The centroids must be in raw units."""
        return ClusterModel(self.features, scaler.scale(self.centers), scaler)

    def raw_centers(self) -> np.ndarray:
        """Return the centroids in raw units. Features with a zero scaling range are 0."""
        return self.centers * self.scaler.ranges if self.scaler else self.centers

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        """Transform raw points into the feature space of the centroids."""
        return self.scaler.scale(points) if self.scaler else points

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest cluster and its squared distance for each raw point."""
        return nearest(self.coordinates(points), self.centers)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and its ``sq_distance``, breaking ties by lowest index.

        The features must be finite; use :meth:`score` for rows that may not be.
        """
        if self.k == 0:
            null_col = F.lit(None)
            return _with_assignment(df, null_col.cast("int"), null_col.cast("double"))
        if not should_inline_sql(self.features, self.k):
            assignment = self._nearest_by_batch(vector(self.features))
            return _with_assignment(
                df, assignment["cluster"], assignment["sq_distance"]
            )
        dist_df, dist_cols = self.with_distances(df)
        cluster = argmin_label(dict(enumerate(dist_cols)))
        return _with_assignment(dist_df, cluster, min_of_columns(dist_cols)).drop(
            *dist_cols
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Like :meth:`assign`, but both columns are null for rows with a non-finite feature."""
        finite = is_finite(*self.features)
        cluster = F.when(finite, F.col("cluster"))
        distance = F.when(finite, F.col("sq_distance"))
        return _with_assignment(self.assign(df), cluster, distance)

    def with_distances(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` with a squared distance column per centroid, and the new column names."""
        feature_exprs = (
            self.scaler.formulas() if self.scaler else map(quoted, self.features)
        )
        # Non-nullable coordinates avoid per-term null checks, which halves the generated code.
        coords = {
            f"_coordinate_{index}": F.expr(f"coalesce({expr}, 0D)")
            for index, expr in enumerate(feature_exprs)
        }
        distances = {
            f"_distance_{cluster}": squared_distance(list(coords), center)
            for cluster, center in enumerate(self.centers)
        }
        return df.withColumns(coords).withColumns(distances).drop(*coords), list(
            distances
        )

    def to_dict(self) -> dict:
        """Serialize the model to a dict that round-trips losslessly through JSON."""
        scaler = asdict(self.scaler) if self.scaler else None
        return {
            "features": self.features,
            "centers": self.centers.tolist(),
            "scaler": scaler,
        }

    @classmethod
    def from_dict(cls, data: dict) -> "ClusterModel":
        """Deserialize a model from the output of :meth:`to_dict`."""
        scaler = data["scaler"]
        if scaler:
            scaler = RobustScaler(
                tuple(scaler["features"]), tuple(scaler["ranges"]), scaler["n"]
            )
        return cls(data["features"], np.array(data["centers"], dtype=float), scaler)

    def _nearest_by_batch(self, vectors: Column) -> Column:
        @F.arrow_udf("cluster int, sq_distance double")
        def find_nearest_center(batch: pa.Array) -> pa.Array:
            assignments = self.nearest(to_point_matrix(batch).astype(float))
            return pa.StructArray.from_arrays(assignments, ["cluster", "sq_distance"])

        return find_nearest_center(vectors)


def _with_assignment(df: DataFrame, cluster: Column, distance: Column) -> DataFrame:
    return df.withColumns({"cluster": cluster, "sq_distance": distance})
