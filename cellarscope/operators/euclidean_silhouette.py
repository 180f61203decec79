"""Approximate silhouette scores using Euclidean rather than squared Euclidean distance.

Mean Euclidean distances have no closed form, so each row is scored against a weighted sample of
each cluster (following Altieri, Pietracaprina, Pucci and Vandin, 2021). Outliers dominate mean
distances and are sampled with higher probability. Large clusters need less precision per row, so
each of their rows uses one of several smaller subsamples (panels), whose errors average out.
"""

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellarscope.functions.geometry import squared_distance, vector
from cellarscope.operators.blocks import to_point_matrix
from cellarscope.operators.ranking import deterministic_uniform
from cellarscope.operators.silhouette import cluster_moments, silhouette_coefficient
from cellarscope.runtime import collect_bounded

# At this expected sample size per cluster, the standard error of a mean silhouette is about 0.003.
SAMPLE_ROWS = 8192
MAX_CLUSTERS = 64
_MAX_PANELS = 32
_MIN_ROWS_PER_PANEL = 256


def estimate_silhouettes(
    df: DataFrame, features: Sequence[str], row_id: str, seed: int = 1
) -> DataFrame:
    """Return the exact ``n`` and estimated mean ``silhouette`` of each ``cluster``.

    The silhouette is null if there is only one cluster.

    Args:
        df: Rows with finite features and an integer ``cluster``.
        row_id: A unique ID column. The random draws depend only on this column and the seed.
    """
    moments = collect_bounded(cluster_moments(df, features), MAX_CLUSTERS, "clusters")
    score = F.lit(None).cast("double")
    if len(moments) > 1:
        sizes = {row.cluster: row.n for row in moments}
        sample = _draw_sample(
            df, features, moments, deterministic_uniform(row_id, seed)
        )
        broadcast_sample = df.sparkSession.sparkContext.broadcast(sample)

        @F.arrow_udf("double")
        def score_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            scorer = _SilhouetteScorer(broadcast_sample.value, sizes)
            for points, labels, draws in batches:
                scores = scorer.score(
                    to_point_matrix(points), labels.to_numpy(), draws.to_numpy()
                )
                yield pa.array(scores)

        score = score_batches(
            vector(features), "cluster", deterministic_uniform(row_id, seed + 1)
        )
    return df.groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg(score).alias("silhouette")
    )


def _draw_sample(
    df: DataFrame, features: Sequence[str], moments: Sequence[Row], draw: Column
) -> pa.Table:
    """Collect the rows whose uniform ``draw`` is below their sampling rate, ``odds``.

    The rates sum to ``SAMPLE_ROWS`` per cluster, which bounds the sample at any table size.
    """
    sampling_rates = []
    for row in moments:
        dist_ratio = (
            squared_distance(features, row.mean) / row.spread
            if row.spread
            else F.lit(1.0)
        )
        weight = (1 + dist_ratio) / (2.0 * row.n)
        sampling_rates.append(
            F.when(F.col("cluster") == row.cluster, SAMPLE_ROWS * weight)
        )
    candidate = F.struct(
        "cluster",
        vector(features).alias("point"),
        F.coalesce(*sampling_rates).alias("odds"),
        draw.alias("draw"),
    )
    # The generator blocks predicate pushdown, which would duplicate every expression.
    candidates_df = df.select(F.inline(F.array(candidate)))
    return candidates_df.filter("draw < odds").toArrow().sort_by("draw")


class _SilhouetteScorer:
    """Scores the rows of one task against subsamples (panels) of the weighted sample."""

    def __init__(self, sample: pa.Table, sizes: dict[int, int]):
        self._sizes = sizes
        self._points = to_point_matrix(sample["point"].combine_chunks()).astype(float)
        self._clusters, self._odds, self._draws = (
            sample[name].to_numpy() for name in ("cluster", "odds", "draw")
        )
        self._panel = cache(self._make_panel)

    def score(
        self, points: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Compute each row's silhouette using the panel selected by its draw in [0, 1)."""
        scores = np.zeros(len(points))
        for label, size in self._sizes.items():
            members = np.flatnonzero((labels == label) & (size > 1))
            num_panels = min(max(size // _MIN_ROWS_PER_PANEL, 1), _MAX_PANELS)
            panel_ids = (draws[members] * num_panels).astype(int)
            for panel_id in np.unique(panel_ids):
                rows = members[panel_ids == panel_id]
                dists = {
                    cluster: self._mean_distances(
                        points[rows], cluster, panel_id, num_panels
                    )
                    for cluster in self._sizes
                }
                intra = dists.pop(label) * size / (size - 1)
                scores[rows] = silhouette_coefficient(
                    intra, np.min(list(dists.values()), axis=0)
                )
        return scores

    def _mean_distances(self, points: np.ndarray, *panel_key: int) -> np.ndarray:
        origin, factors, weights = self._panel(*panel_key)
        offsets = points - origin
        terms = np.column_stack(
            [offsets, np.square(offsets).sum(axis=1), np.ones(len(points))]
        )
        sq_distances = terms @ factors
        return (
            np.sqrt(np.abs(sq_distances, out=sq_distances), out=sq_distances) @ weights
        )

    def _make_panel(
        self, cluster: int, panel_id: int, num_panels: int
    ) -> tuple[np.ndarray, ...]:
        """Return an origin, a matrix mapping (x, x.x, 1) to squared distances, and the weights."""
        # The inclusion probability is odds / num_panels, so extreme outliers are in every panel.
        members = np.flatnonzero(self._clusters == cluster)
        slots = (np.arange(len(members)) - panel_id) % num_panels
        indices = members[slots + self._draws[members] < self._odds[members]]
        weights = 1 / np.minimum(1.0, self._odds[indices] / num_panels)
        origin = np.median(self._points[indices], axis=0)
        offsets = self._points[indices] - origin
        factors = np.vstack(
            [-2 * offsets.T, np.ones(len(indices)), np.square(offsets).sum(axis=1)]
        )
        return origin, factors, weights / weights.sum()
