"""NumPy K-means kernels that run on the bounded array of points held by a single task."""

import numpy as np


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return (k, n) squared distances, summed in feature order so ties match the SQL results."""
    distances = np.zeros((len(centers), len(points)))
    diff = np.empty_like(distances)
    for values, coordinates in zip(points.T, centers.T):
        np.subtract(values, coordinates[:, None], out=diff)
        distances += np.square(diff, out=diff)
    return distances


def argmin_and_min(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmin and minimum of each column, taking the first row on ties."""
    minima = distances.min(axis=0)
    # Counting the rows before the minimum is several times faster than argmin across rows.
    indices = np.zeros(len(minima), np.int32)
    searching = np.ones(len(minima), bool)
    for row in distances[:-1]:
        searching &= row > minima
        indices += searching
    return indices, minima


def nearest(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index (lowest on ties) and squared distance to it."""
    return argmin_and_min(squared_distances(points, centers))


def sums_by_label(labels: np.ndarray, k: int, *values: np.ndarray) -> np.ndarray:
    """Return one row per label in ``range(k)`` with its count and the sums of ``values``."""
    one_hot = (labels == np.arange(k, dtype=labels.dtype)[:, None]).astype(float)
    return np.column_stack(
        [one_hot.sum(axis=1), *(one_hot @ array for array in values)]
    )


def sort_by_norm(centers: np.ndarray) -> np.ndarray:
    """Sort the centres by ascending Euclidean norm."""
    return centers[np.argsort(np.square(centers).sum(axis=1), kind="stable")]


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, draws: int
) -> np.ndarray:
    """Choose k initial centres with weighted K-means++, capped at the number of distinct points.

    With multiple draws, the candidate with the lowest within-cluster sum of squares is returned.
    A bisecting initialisation is also considered in case every random draw is poor. The result
    does not depend on the input order.
    """
    order = np.lexsort(points.T)
    points, weights = np.asfortranarray(points[order]), weights[order]
    rng = np.random.default_rng(seed)
    sizes = np.array([len(points)])
    candidates = [_sample_centers(points, weights, k, rng) for _ in range(draws)]
    if draws > 1:
        counts, means = _bisect_groups(points, sizes, k, weights)
        candidates += [means[0]] if counts.all() else []

    def compute_cost(centers: np.ndarray) -> float:
        labels, _ = nearest(points, centers)
        _, (means,) = _group_means(points, sizes, labels, k, weights)
        return weights @ np.square(points - means[labels]).sum(axis=1)

    return sort_by_norm(min(candidates, key=compute_cost))


def _sample_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres in proportion to weight times squared distance to the nearest chosen one."""
    indices, scores, distances = [], weights, np.inf
    while len(indices) < k and scores.any():
        cumulative = scores.cumsum()
        indices.append(
            cumulative.searchsorted(rng.random() * cumulative[-1], side="right")
        )
        distances = np.minimum(
            distances, squared_distances(points, points[indices[-1:]])[0]
        )
        scores = weights * distances
    return points[indices]


def fit_groups(
    points: np.ndarray, sizes: np.ndarray, k: int, max_iterations: int, max_shift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm with bisecting initialisation on many small, contiguous groups.

    Returns:
        A (groups, k, d) array of centres, and a (groups, k) mask of non-empty clusters.
    """
    counts, centers = _bisect_groups(points, sizes, k)
    active = np.arange(len(sizes))
    unconverged = np.ones(len(sizes), bool)
    for remaining in reversed(range(max_iterations + 1)):
        distances = np.repeat(np.where(counts[active].T, 0.0, np.inf), sizes, axis=1)
        for values, coordinates in zip(points.T, centers[active].T):
            distances += np.square(values - np.repeat(coordinates, sizes, axis=1))
        counts[active], means = _group_means(
            points, sizes, argmin_and_min(distances)[0], k
        )
        if not (remaining and unconverged.any()):
            break
        points = points.T.compress(np.repeat(unconverged, sizes), axis=1).T
        active = active[unconverged]
        sizes = sizes[unconverged]
        means = means[unconverged]
        shifts = np.linalg.norm(means - centers[active], axis=2) * (counts[active] > 0)
        centers[active], unconverged = means, shifts.max(axis=1) > max_shift
    return centers, counts > 0


def _bisect_groups(
    points: np.ndarray, sizes: np.ndarray, k: int, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Split each group k - 1 times and return the cluster counts and means.

    Each split is at the mean of the cluster and feature with the largest sum of squared deviations.
    """
    labels = np.zeros(len(points), np.int32)
    rows = np.arange(len(points))
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    for new_label in range(1, k):
        residuals = (
            points
            - _group_means(points, sizes, labels, k, weights)[1][group_ids, labels]
        )
        counts, variances = _group_means(
            np.square(residuals), sizes, labels, k, weights
        )
        best_splits = (
            (counts[..., None] * variances).reshape(len(sizes), -1).argmax(axis=1)
        )
        cluster, feature = np.divmod(best_splits[group_ids], points.shape[1])
        labels[(labels == cluster) & (residuals[rows, feature] > 0)] = new_label
    return _group_means(points, sizes, labels, k, weights)


def _group_means(
    points: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    k: int,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and mean per group and cluster, using optional frequency weights."""
    bin_ids = np.repeat(np.arange(len(sizes)) * k, sizes) + labels
    counts = np.bincount(bin_ids, weights, len(sizes) * k)
    columns = points.T if weights is None else points.T * weights
    sums = np.column_stack(
        [np.bincount(bin_ids, values, len(counts)) for values in columns]
    )
    means = sums / np.maximum(counts, 1)[:, None]
    return counts.reshape(len(sizes), k), means.reshape(len(sizes), k, -1)
