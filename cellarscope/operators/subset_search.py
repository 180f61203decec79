"""Two-cluster K-means on every subset of the features at once.

The decision boundary between two centers is a hyperplane, with zero coefficients for the features
that a subset excludes. One matrix product therefore assigns a block of rows for all subsets, and
a second one computes the per-cluster sums. Thousands of fits share each pass over the table, so
the search can be exhaustive.
"""

from itertools import compress, product

import numpy as np
from pyspark.sql import DataFrame

from cellarscope.functions.grades import is_high, is_low
from cellarscope.operators.agreement import adjusted_rand_index, purity
from cellarscope.operators.blocks import PointBlocks, point_blocks
from cellarscope.operators.covariance import Covariance, covariance
from cellarscope.operators.kmeans import UNTIL_CONVERGED, StoppingCriteria
from cellarscope.operators.scaling import RobustScaler
from cellarscope.runtime import create_local_df
from cellarscope.schema import GRADE

MAX_FEATURES = 12

# Keep tiles small enough for the subset-by-row assignment matrix to fit in the CPU cache.
_TILE_ROWS, _TILE_SUBSETS = 256, 256
_SCHEMA = (
    "rank_no int, features string, n_features int, n_total bigint, n_graded bigint,"
    " adjusted_rand double, accuracy double, cost double"
)


def rank_feature_subsets(
    df: DataFrame,
    scaler: RobustScaler,
    grade_col: str = GRADE,
    stopping: StoppingCriteria = UNTIL_CONVERGED,
) -> DataFrame:
    """Rank the subsets of a scaler's features by how their two clusters match low and high grades.

    Every subset is fitted on all rows, scaled, starting from a split along its first principal
    component. Subsets are ranked by ``adjusted_rand``, with ties going to the smaller subset.
    ``accuracy`` is the fraction of graded rows in the majority grade class of their cluster.
    """
    features = scaler.features
    if len(features) > MAX_FEATURES:
        raise ValueError(f"An exhaustive search takes at most {MAX_FEATURES} features")
    cov = covariance(df, features).scaled_by(scaler)
    if cov.n == 0:
        return create_local_df(df.sparkSession, [], _SCHEMA)
    masks = np.array(list(product([True, False], repeat=len(features)))[:-1])
    class_flags = {
        "_low": is_low(grade_col).cast("float"),
        "_high": is_high(grade_col).cast("float"),
    }
    flagged_df = df.withColumns(class_flags)
    columns = [*features, *class_flags]
    with point_blocks(flagged_df, columns, use_all_cores=True) as blocks:
        counts, costs = _fit_subsets(blocks, scaler, cov, masks, stopping)

    ari_scores = [
        adjusted_rand_index(table) if table.sum() >= 2 else None for table in counts
    ]
    ranking = sorted(
        range(len(masks)), key=lambda i: (-(ari_scores[i] or 0), masks[i].sum())
    )
    rows = []
    for rank, i in enumerate(ranking, start=1):
        names = list(compress(features, masks[i]))
        metrics = ari_scores[i], purity(counts[i]), costs[i]
        rows.append(
            (rank, ",".join(names), len(names), cov.n, counts[i].sum(), *metrics)
        )
    return create_local_df(df.sparkSession, rows, _SCHEMA)


def _initial_centers(cov: Covariance, masks: np.ndarray) -> np.ndarray:
    """Return centers at +/- 1 standard deviation along each subset's first principal component."""
    variances, axes = np.linalg.eigh(cov.matrix * masks[:, :, None] * masks[:, None, :])
    offsets = axes[..., -1] * masks * np.sqrt(np.abs(variances[:, -1:]))
    return np.stack([-offsets, offsets], axis=1)


def _fit_subsets(
    blocks: PointBlocks,
    scaler: RobustScaler,
    cov: Covariance,
    masks: np.ndarray,
    stopping: StoppingCriteria,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each subset and return its final counts by cluster and grade class, and final cost."""
    centers = _initial_centers(cov, masks)
    total_variances = masks @ cov.matrix.diagonal()
    counts = np.zeros((len(masks), 2, 2), np.int64)
    costs = np.zeros(len(masks))
    active = np.arange(len(masks))
    unconverged = np.ones(len(masks), bool)
    for _ in range(stopping.max_iterations + 1):
        current = centers[active]
        totals = _cluster_totals(blocks, scaler, cov.mean, current)
        sums, counts[active], sizes = (
            totals[..., :-3],
            totals[..., -3:-1],
            totals[..., -1:],
        )
        explained = (current * (2 * sums - sizes * current)).sum(axis=(1, 2))
        costs[active] = np.maximum(total_variances[active] * (cov.n - 1) - explained, 0)
        means = (
            np.divide(sums, sizes, out=current.copy(), where=sizes > 0)
            * masks[active, None]
        )
        centers[active], shifts = means, np.linalg.norm(means - current, axis=2).max(
            axis=1
        )
        active = active[unconverged]
        unconverged = shifts[unconverged] > stopping.max_shift
        if not len(active):
            break
    return counts, costs


def _cluster_totals(
    blocks: PointBlocks, scaler: RobustScaler, mean: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return feature sums followed by low, high and total row counts, per subset and cluster."""
    n_features = len(mean)
    # Appending a 1 to each point lets one matrix product give its side of every hyperplane.
    thresholds = (np.square(centers[:, 1]) - np.square(centers[:, 0])).sum(axis=1) / 2
    planes = np.column_stack([centers[:, 1] - centers[:, 0], -thresholds])

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        centered = scaler.scale(block[:, :n_features]) - mean
        ones = np.ones(len(block))
        points = np.ascontiguousarray(np.column_stack([centered, ones]))
        rows = np.ascontiguousarray(
            np.column_stack([centered, block[:, n_features:], ones])
        )
        cluster1_sums = np.zeros((len(planes), rows.shape[1]))
        for subset_slice, row_slice in product(
            _tile_slices(len(planes), _TILE_SUBSETS),
            _tile_slices(len(rows), _TILE_ROWS),
        ):
            margins = planes[subset_slice] @ points[row_slice].T
            cluster1_sums[subset_slice] += (
                np.greater(margins, 0, out=margins) @ rows[row_slice]
            )
        return np.stack([rows.sum(axis=0) - cluster1_sums, cluster1_sums], axis=1)

    return blocks.total(aggregate_block, (len(centers), 2, n_features + 3))


def _tile_slices(length: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, length, size)]
