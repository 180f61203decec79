"""Silhouette scores using squared Euclidean distance, without pairwise row comparisons.

A row's silhouette is (b - a) / max(a, b). Here a is its mean squared distance to the other rows
of its cluster, and b the smallest such mean to the rows of another cluster. It is 0 for a
singleton cluster or if a equals b, and null if there is no other cluster.

The mean squared distance to a cluster's rows is the squared distance to their mean plus their
total variance (``spread``). So one aggregation and one more pass give exact results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import (
    array_from_exprs,
    element_exprs,
    should_inline_sql,
    argmin_label,
    min_of_columns,
    squared_distance,
    vector,
)
from cellarscope.functions.sql_text import number, quoted
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import PointBlocks, to_point_matrix, point_blocks
from cellarscope.operators.joins import GroupTable
from cellarscope.operators.kernels import (
    argmin_and_min,
    squared_distances,
    sums_by_label,
)
from cellarscope.runtime import collect_bounded

MAX_CLUSTERS = 4096

# Maps a block to one (points, labels) pair per clustering.
_Labeller = Callable[[np.ndarray], Sequence[tuple[np.ndarray, np.ndarray]]]


def cluster_moments(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``spread`` (mean squared distance to the mean) per cluster."""
    return df.groupBy(*by, "cluster").agg(*_moment_aggregates(features))


def with_silhouettes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``neighbor_cluster`` and ``silhouette`` to rows with a zero-based ``cluster`` label."""
    moments = collect_bounded(cluster_moments(df, features), MAX_CLUSTERS, "clusters")
    return _score_rows(df, features, sorted(moments))


def mean_silhouette(df: DataFrame, features: Sequence[str]) -> float | None:
    """Return the mean silhouette of all rows, or None with fewer than two clusters."""
    return mean_silhouettes(df, [features])[0]


def mean_silhouettes(
    df: DataFrame, feature_sets: Sequence[Sequence[str]]
) -> list[float | None]:
    """Compute :func:`mean_silhouette` for each feature set, using two passes in total."""
    moments_df = df.groupBy("cluster").agg(
        *[F.struct(*_moment_aggregates(features)) for features in feature_sets]
    )
    cluster_rows = sorted(collect_bounded(moments_df, MAX_CLUSTERS, "clusters"))
    score_cols = [f"_silhouette_{index}" for index in range(len(feature_sets))]
    for index, (features, score_col) in enumerate(zip(feature_sets, score_cols)):
        moments = [
            (cluster, *moments_by_set[index])
            for cluster, *moments_by_set in cluster_rows
        ]
        df = _score_rows(df, features, moments).withColumnRenamed(
            "silhouette", score_col
        )
    return list(df.agg(*map(F.avg, score_cols)).first())


def with_silhouettes_per_group(
    df: DataFrame, features: Sequence[str], key: str, k: int
) -> DataFrame:
    """Like :func:`with_silhouettes` for clusters 0 to k - 1, comparing only within a group."""
    entry = F.struct("cluster", F.struct("n", "mean", "spread"))
    groups = cluster_moments(df, features, [key]).groupBy(key)
    moments_df = groups.agg(
        F.sum("n").alias("n_total"),
        F.map_from_entries(F.collect_list(entry)).alias("clusters"),
    )
    moment_cols = {
        f"_cluster_{cluster}": F.col("clusters")[cluster] for cluster in range(k)
    }
    joined_df = GroupTable(
        moments_df.withColumns(moment_cols).drop("clusters"), key
    ).attach(df)
    cluster_exprs = {}
    for cluster, name in enumerate(moment_cols):
        distance_to_mean = squared_distance(
            features, element_exprs(f"{name}.mean", len(features))
        )
        cluster_exprs[cluster] = f"{name}.n", distance_to_mean + F.col(f"{name}.spread")
    return _score_with_sql(joined_df, cluster_exprs).drop("n_total", *moment_cols)


def model_silhouettes(
    blocks: PointBlocks, models: Sequence[ClusterModel]
) -> list[float | None]:
    """Return the mean silhouette of each model's clusters, measured on the unscaled features."""

    def label_block(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(points, model.nearest(points)[0]) for model in models]

    if not blocks.spread.n:
        return [None] * len(models)
    origins = np.zeros(
        (len(models), max(model.k for model in models), len(blocks.spread.mean))
    )
    for origin, model in zip(origins, models):
        origin[: model.k] = model.raw_centers()
    cluster_sizes, score_sums = _sums_by_cluster(blocks, label_block, origins)
    return [
        float(sums.sum() / sizes.sum()) if np.count_nonzero(sizes) > 1 else None
        for sizes, sums in zip(cluster_sizes, score_sums)
    ]


def label_silhouettes(
    df: DataFrame, features: Sequence[str], labels: Sequence[Column], k: int
) -> list[list[tuple[int, int, float | None]]]:
    """Score each column of labels below k as a clustering, excluding rows where it is null.

    Returns:
        For each column, a list of (label, row count, mean silhouette) for the labels present.
    """
    n_features = len(features)
    label_cols = {
        f"_label_{index}": F.coalesce(label, F.lit(-1)).cast("float")
        for index, label in enumerate(labels)
    }

    def label_block(block: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        points = block.T[:n_features]
        label_ids = block.T[n_features:].astype(np.int32)
        return [
            (points.compress(ids >= 0, axis=1).T, ids[ids >= 0]) for ids in label_ids
        ]

    def sum_features(block: np.ndarray) -> np.ndarray:
        return np.stack(
            [sums_by_label(ids, k, points) for points, ids in label_block(block)]
        )

    with point_blocks(df.withColumns(label_cols), [*features, *label_cols]) as blocks:
        totals = blocks.total(sum_features, (len(labels), k, 1 + n_features))
        means = totals[..., 1:] / np.maximum(totals[..., :1], 1)
        cluster_sizes, score_sums = _sums_by_cluster(blocks, label_block, means)
    return [
        [
            (
                index,
                sizes[index],
                sums[index] / sizes[index] if sizes[index] < sizes.sum() else None,
            )
            for index in np.flatnonzero(sizes)
        ]
        for sizes, sums in zip(cluster_sizes, score_sums)
    ]


def silhouette_coefficient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return (b - a) / max(a, b), or 0 where a equals b."""
    return np.divide(b - a, np.maximum(a, b), out=np.zeros_like(a), where=a != b)


def _moment_aggregates(features: Sequence[str]) -> list[Column]:
    def if_constant_sql(name: str, then_sql: str, else_sql: str) -> str:
        return f"if(min({name}) = max({name}), {then_sql}, {else_sql})"

    # Identical rows must be at distance exactly 0, or the silhouette is a ratio of rounding errors.
    names = [quoted(name) for name in features]
    means = [if_constant_sql(name, f"min({name})", f"avg({name})") for name in names]
    variances = [if_constant_sql(name, "0", f"var_pop({name})") for name in names]
    spread = F.expr(" + ".join(variances))
    return [
        F.count("*").alias("n"),
        array_from_exprs(means).alias("mean"),
        spread.alias("spread"),
    ]


def _score_rows(
    df: DataFrame, features: Sequence[str], moments: Sequence[tuple]
) -> DataFrame:
    if len(moments) < 2:
        return _with_silhouette_columns(
            df, F.lit(None).cast("int"), F.lit(None).cast("double")
        )
    # Count each cluster twice: the equally long assignment expression is compiled with this one.
    if not should_inline_sql(features, 2 * len(moments)):
        scores = _ClusterMoments(*map(np.array, zip(*moments))).by_batch(
            vector(features)
        )
        return _with_silhouette_columns(df, scores["neighbor"], scores["silhouette"])
    cluster_exprs = {
        cluster: (number(n), squared_distance(features, mean) + spread)
        for cluster, n, mean, spread in moments
    }
    return _score_with_sql(df, cluster_exprs)


def _with_silhouette_columns(
    df: DataFrame, neighbor: Column, silhouette: Column
) -> DataFrame:
    return df.withColumns({"neighbor_cluster": neighbor, "silhouette": silhouette})


def _score_with_sql(
    df: DataFrame, cluster_exprs: Mapping[int, tuple[str, Column]]
) -> DataFrame:
    """Score rows, given SQL for each cluster's size and the mean squared distance to its rows."""
    distance_cols = {}
    intra_cases = []
    inter_cols = {}
    for cluster, (size, distance) in cluster_exprs.items():
        name = f"_reach_{cluster}"
        distance_cols[name] = distance
        intra_cases.append(
            f"WHEN {cluster} THEN try_divide({name} * {size}, {size} - 1)"
        )
        inter_cols[f"_other_{cluster}"] = F.expr(
            f"if(cluster = {cluster}, NULL, {name})"
        )
    terms = {
        "_a": F.expr(f"CASE cluster {' '.join(intra_cases)} END"),
        "_b": min_of_columns(list(inter_cols)),
    }
    silhouette = (
        "CASE WHEN _a != _b THEN (_b - _a) / greatest(_a, _b) WHEN _b >= 0 THEN 0 END"
    )
    neighbor = F.when(
        F.isnotnull("_b"), argmin_label(dict(zip(cluster_exprs, inter_cols)))
    )
    distances_df = (
        df.withColumns(distance_cols).withColumns(inter_cols).withColumns(terms)
    )
    return _with_silhouette_columns(distances_df, neighbor, F.expr(silhouette)).drop(
        *distance_cols, *inter_cols, *terms
    )


@dataclass(frozen=True, eq=False)
class _ClusterMoments:
    """Moments of the non-empty clusters, sorted by label, for scoring arrays of points."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    def score(
        self, points: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest other cluster and silhouette."""
        if len(self.labels) < 2:
            return labels, np.zeros(len(points))
        cluster_indices = np.searchsorted(self.labels, labels)
        row_indices = np.arange(len(points))
        sizes = self.sizes[cluster_indices]
        distances = squared_distances(points, self.means)
        distances += self.spreads[:, None]
        a = distances[cluster_indices, row_indices] * sizes / np.maximum(sizes - 1, 1)
        distances[cluster_indices, row_indices] = np.inf
        neighbors, b = argmin_and_min(distances)
        return self.labels[neighbors], np.where(
            sizes > 1, silhouette_coefficient(a, b), 0.0
        )

    def by_batch(self, vectors: Column) -> Column:
        """Apply :meth:`score` in an Arrow UDF and return a struct column."""

        @F.arrow_udf("neighbor int, silhouette double")
        def silhouette(points: pa.Array, labels: pa.Array) -> pa.Array:
            neighbors, scores = self.score(
                to_point_matrix(points).astype(float), labels.to_numpy()
            )
            columns = neighbors.astype(np.int32), scores
            return pa.StructArray.from_arrays(columns, ["neighbor", "silhouette"])

        return silhouette(vectors, "cluster")


def _sums_by_cluster(
    blocks: PointBlocks, label_block: _Labeller, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cluster sizes and silhouette sums as (n_clusterings, k) arrays in two shared passes.

    Args:
        origins: An (n_clusterings, k, d) array with a reference point near each cluster, about
            which its moments are computed.
    """
    n_clusterings, k, n_features = origins.shape

    def sum_moments(block: np.ndarray) -> np.ndarray:
        sums = []
        for (points, labels), origin in zip(label_block(block), origins):
            deltas = points.T - origin.T.take(labels, axis=1)
            sums.append(
                sums_by_label(
                    labels, k, np.einsum("ij,ij->j", deltas, deltas), deltas.T
                )
            )
        return np.stack(sums)

    totals = blocks.total(sum_moments, (n_clusterings, k, 2 + n_features))
    sizes = totals[..., 0]
    averages = totals / np.maximum(totals[..., :1], 1)
    means = origins + averages[..., 2:]
    spreads = np.maximum(averages[..., 1] - np.square(averages[..., 2:]).sum(axis=2), 0)
    moments = [
        _ClusterMoments(
            np.flatnonzero(size), size[size > 0], mean[size > 0], spread[size > 0]
        )
        for size, mean, spread in zip(sizes, means, spreads)
    ]

    def sum_scores(block: np.ndarray) -> np.ndarray:
        sums = np.zeros((n_clusterings, k))
        for index, (points, labels) in enumerate(label_block(block)):
            sums[index] = np.bincount(
                labels, moments[index].score(points, labels)[1], k
            )
        return sums

    return sizes.astype(np.int64), blocks.total(sum_scores, (n_clusterings, k))
