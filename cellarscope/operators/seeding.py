"""Centre initialisation for K-means.

Each fit takes a small weighted sample, a lightweight coreset (Bachem, Lucic and Krause, 2018), and
selects its initial centres from it with K-means++. No Lloyd iterations run on the sample: every
iteration is counted and uses the full dataset.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import PointBlocks, FeatureStats
from cellarscope.operators.kernels import init_kmeans_plus_plus
from cellarscope.operators.scaling import RobustScaler

CORESET_ROWS = 8192

_INITIAL_CENTERS_SCHEMA = "spec bigint, centers array<array<double>>"


@dataclass(frozen=True)
class KMeansSpec:
    """Configuration for a K-means fit.

    Attributes:
        k: The number of clusters.
        seed: The random seed for coreset sampling and K-means++.
        scaler: An optional scaler applied to the features before clustering.
        draws: The number of K-means++ initialisations to compare. With 1, a single random
            initialisation is used as is.
    """

    k: int = 2
    seed: int = 1
    scaler: RobustScaler | None = None
    draws: int = 4

    def __post_init__(self):
        if self.k < 1 or self.draws < 1:
            raise ValueError(
                f"k and draws must be at least 1, not {self.k} and {self.draws}"
            )


def choose_starts(
    blocks: PointBlocks, specs: Sequence[KMeansSpec]
) -> list[ClusterModel]:
    """Return an initial model per spec with k centres, capped at the number of distinct points."""
    stats = blocks.spread
    empty_models = [
        ClusterModel(blocks.features, np.empty((0, 0)), spec.scaler) for spec in specs
    ]
    if stats.n == 0:
        return empty_models

    def sample_block(points: np.ndarray) -> Iterator[dict]:
        cache = {}
        for index, spec in enumerate(specs):
            key = spec.seed, spec.scaler
            if key not in cache:
                cache[key] = _sample_coreset(
                    points, stats, empty_models[index], spec.seed
                ).tobytes()
            if cache[key]:
                yield {"spec": index, "sample": cache[key]}

    def init_centers(samples: pa.Table) -> pa.Table:
        spec = specs[samples["spec"][0].as_py()]
        coreset = np.frombuffer(b"".join(samples["sample"].to_pylist()))
        coreset = coreset.reshape(-1, 1 + len(stats.mean))
        weights, points = coreset[:, 0], coreset[:, 1:]
        centers = init_kmeans_plus_plus(points, weights, spec.k, spec.seed, spec.draws)
        return pa.table({"spec": samples["spec"][:1], "centers": [centers.tolist()]})

    samples_df = blocks.map(sample_block, "spec bigint, sample binary")
    by_spec = samples_df.repartition(len(specs), "spec").groupBy("spec")
    centers_by_spec = dict(
        by_spec.applyInArrow(init_centers, _INITIAL_CENTERS_SCHEMA).collect()
    )
    return [
        add_centers(
            blocks,
            empty_models[index].with_centers(np.array(centers_by_spec[index])),
            spec.k,
        )
        for index, spec in enumerate(specs)
    ]


def add_centers(blocks: PointBlocks, model: ClusterModel, k: int) -> ClusterModel:
    """Add the farthest points as centres until there are k or every distinct point is a centre.

    This recovers rare distinct rows missed by sampling, and reseeds empty clusters.
    """
    while model.k < k:
        distance, point = _find_farthest_point(blocks, model)
        if distance == 0:
            break
        model = model.with_centers(np.vstack([model.centers, point]))
    return model


def _sample_coreset(
    points: np.ndarray, stats: FeatureStats, model: ClusterModel, seed: int
) -> np.ndarray:
    """Sample coreset rows from a block, each a weight and coordinates in the model's feature space.

    The sampling distribution is half uniform and half proportional to squared distance from the
    mean. Probabilities sum to at most ``CORESET_ROWS`` across all blocks, which bounds the expected
    sample size regardless of table size.
    """
    feature_weights = np.square(model.coordinates(np.ones_like(stats.mean)))
    variance = stats.variance @ feature_weights
    relative_distances = (
        np.square(points - stats.mean) @ feature_weights / (variance or 1.0)
    )
    probabilities = np.minimum(
        1.0, CORESET_ROWS * (1 + relative_distances) / (2 * stats.n)
    )
    # Seed from the block's content so that a retried task samples the same rows.
    rng = np.random.default_rng([seed, zlib.crc32(points.sum(axis=1))])
    is_sampled = rng.random(len(points)) < probabilities
    return np.column_stack(
        [1 / probabilities[is_sampled], model.coordinates(points[is_sampled])]
    )


def _find_farthest_point(
    blocks: PointBlocks, model: ClusterModel
) -> tuple[float, list[float]]:
    def find_farthest_in_block(points: np.ndarray) -> Iterator[dict]:
        _, distances = model.nearest(points)
        point = model.coordinates(points[distances.argmax()])
        yield {"distance": distances.max(), "point": point.tolist()}

    candidates_df = blocks.map(
        find_farthest_in_block, "distance double, point array<double>"
    )
    return candidates_df.agg(F.max(F.struct("distance", "point"))).first()[0]
