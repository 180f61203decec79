"""Distributed K-means (Lloyd's algorithm) for one or more models that share each table scan.

MLlib's estimator fits one model at a time, accepts no initial centres and exposes no per-iteration
state. Parameter sweeps, warm starts and resumable runs need these capabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellarscope.functions.geometry import Features
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import PointBlocks, point_blocks
from cellarscope.operators.kernels import nearest, sort_by_norm, sums_by_label
from cellarscope.operators.seeding import KMeansSpec, add_centers, choose_starts
from cellarscope.runtime import create_local_df
from cellarscope.schema import build_ddl


@dataclass(frozen=True)
class StoppingCriteria:
    """Limits for a fit, which stops as soon as either is reached.

    Attributes:
        max_iterations: The maximum number of centre updates.
        max_shift: Stop after an iteration in which no centre moved farther than this.
    """

    max_iterations: int = 20
    max_shift: float = 1e-4


UNTIL_CONVERGED = StoppingCriteria()


@dataclass(frozen=True, eq=False)
class Clustering:
    """Per-cluster statistics from assigning a table's rows to a model's centres.

    Attributes:
        sizes: The number of rows assigned to each cluster.
        costs: Each cluster's sum of squared distances to its centre.
        means: Each cluster's mean, or its centre if the cluster is empty.
        iterations: The number of centre updates since initialisation.
    """

    model: ClusterModel
    sizes: np.ndarray
    costs: np.ndarray
    means: np.ndarray
    iterations: int = 0

    @classmethod
    def from_totals(cls, model: ClusterModel, totals: np.ndarray) -> "Clustering":
        """Build from one row per cluster containing its size, cost and coordinate sums."""
        sizes = totals[:, :1]
        costs = totals[:, 1:2]
        sums = totals[:, 2:]
        # A zero-cost cluster is empty or all its rows equal the centre. Keep the centre, since
        # dividing could only introduce numerical error.
        means = np.divide(sums, sizes, out=model.centers.astype(float), where=costs > 0)
        return cls(model, sizes[:, 0].astype(np.int64), costs[:, 0], means)

    @property
    def n(self) -> int:
        """The number of rows."""
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        """The sum of squared distances from all rows to their centres."""
        return float(self.costs.sum())

    @property
    def mean_cost(self) -> float:
        """The cost per row, or 0 if there are no rows."""
        return self.cost / max(self.n, 1)

    @property
    def shifts(self) -> np.ndarray:
        """The distance from each centre to its cluster mean."""
        return np.linalg.norm(self.means - self.model.centers, axis=1)

    @property
    def gain(self) -> float:
        """The cost reduction from moving each centre to its cluster mean."""
        return float(self.sizes @ np.square(self.shifts))

    def moved(self) -> ClusterModel:
        """Return the model with each centre moved to its cluster mean."""
        return self.model.with_centers(self.means)

    def rows(self) -> list[tuple]:
        """Return one tuple per cluster with its id, centre coordinates and size."""
        clusters = zip(self.model.centers.tolist(), self.sizes.tolist())
        return [
            (cluster, *center, size) for cluster, (center, size) in enumerate(clusters)
        ]

    def centers_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``cluster``, centre features, ``n``, ``cost`` and ``n_total``."""
        rows = [
            (*row, cost, self.n) for row, cost in zip(self.rows(), self.costs.tolist())
        ]
        schema = f"{center_schema(self.model.features)}, cost double, n_total bigint"
        return create_local_df(spark, rows, schema)


def center_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for :meth:`Clustering.rows`."""
    return f"cluster int, {build_ddl(features, 'double')}, n bigint"


def fit_kmeans(
    df: DataFrame,
    features: Features,
    spec: KMeansSpec,
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> Clustering:
    """Fit a single K-means model. All feature values must be finite."""
    with point_blocks(df, features) as blocks:
        return fit_many(blocks, [spec], stop)[0]


def fit_many(
    blocks: PointBlocks,
    specs: Sequence[KMeansSpec],
    stop: StoppingCriteria = UNTIL_CONVERGED,
) -> list[Clustering]:
    """Fit one model per spec, sharing passes over the data until the slowest fit finishes."""
    return refine(blocks, choose_starts(blocks, specs), stop, refill=True)


def fit_each_k(blocks: PointBlocks, max_k: int) -> list[Clustering]:
    """Fit a model for each k from 1 to ``max_k``, ensuring that cost never increases with k."""
    fits = fit_many(blocks, [KMeansSpec(k) for k in range(1, max_k + 1)])
    for k in range(2, max_k + 1):
        # Poor initialisation can give a higher cost than the k - 1 fit. Warm-starting from that
        # fit with one extra centre cannot increase the cost.
        if fits[k - 1].cost > fits[k - 2].cost:
            warm_start = add_centers(blocks, fits[k - 2].model, k)
            fits[k - 1] = refine(blocks, [warm_start], refill=True)[0]
    return fits


def refine(
    blocks: PointBlocks,
    initial_models: Sequence[ClusterModel],
    stop: StoppingCriteria = UNTIL_CONVERGED,
    refill: bool = False,
) -> list[Clustering]:
    """Run Lloyd's algorithm from the given models. Sizes and costs refer to the final centres.

    Empty clusters keep their centres. With ``refill``, they are reseeded from the farthest row
    instead, and centres are sorted by norm so that similar fits get consistent cluster ids.
    """
    fits = {}
    for completed in refine_as_completed(blocks, initial_models, stop, refill):
        fits.update(completed)
    return [fits[index] for index in range(len(initial_models))]


def refine_as_completed(
    blocks: PointBlocks,
    initial_models: Sequence[ClusterModel],
    stop: StoppingCriteria = UNTIL_CONVERGED,
    refill: bool = False,
) -> Iterator[dict[int, Clustering]]:
    """Like :func:`refine`, but yield fits as they complete, keyed by input index."""
    models, converged = dict(enumerate(initial_models)), set()
    for iteration in range(stop.max_iterations + 1):
        fits = dict(zip(models, measure(blocks, list(models.values()))))
        completed = {
            index: replace(fit, iterations=iteration)
            for index, fit in fits.items()
            if iteration == stop.max_iterations
            or not fit.model.k
            or (index in converged and (fit.sizes.all() or not refill))
        }
        if completed:
            yield completed
        active = {index: fit for index, fit in fits.items() if index not in completed}
        if not active:
            return
        models = {
            index: _update_model(blocks, fit, refill) for index, fit in active.items()
        }
        converged = {
            index
            for index, fit in active.items()
            if fit.shifts.max() <= stop.max_shift and (fit.sizes.all() or not refill)
        }


def measure(blocks: PointBlocks, models: Sequence[ClusterModel]) -> list[Clustering]:
    """Assign rows to clusters and aggregate cluster statistics for all models in one pass."""
    # Send plain arrays to tasks; they serialise much faster than the models and their code.
    params = [
        (model.scaler.divisors if model.scaler else None, model.centers)
        for model in models
    ]

    def aggregate_block(points: np.ndarray) -> np.ndarray:
        return np.vstack(
            [_cluster_totals(points, *model_params) for model_params in params]
        )

    end_offsets = np.cumsum([model.k for model in models])
    totals = blocks.total(
        aggregate_block, (end_offsets[-1], 2 + models[0].centers.shape[1])
    )
    return list(map(Clustering.from_totals, models, np.split(totals, end_offsets)))


def _cluster_totals(
    points: np.ndarray, divisors: np.ndarray | None, centers: np.ndarray
) -> np.ndarray:
    coordinates = points if divisors is None else points / divisors
    labels, distances = nearest(coordinates, centers)
    return sums_by_label(labels, len(centers), distances, coordinates)


def _update_model(blocks: PointBlocks, fit: Clustering, refill: bool) -> ClusterModel:
    if not refill:
        return fit.moved()
    reseeded = add_centers(
        blocks, fit.model.with_centers(fit.means[fit.sizes > 0]), fit.model.k
    )
    return reseeded.with_centers(sort_by_norm(reseeded.centers))
