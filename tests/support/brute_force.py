"""Single-machine reference implementations of the library's algorithms."""

from math import ceil

import numpy as np
import pandas as pd


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - other_points[None, :, :]).sum(axis=2)


def assign(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = squared_distances(points, centers)
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, or its current center if the cluster is empty."""
    return np.array(
        [
            (
                points[labels == cluster].mean(axis=0)
                if (labels == cluster).any()
                else center
            )
            for cluster, center in enumerate(centers)
        ]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares."""
    groups = [points[labels == label] for label in np.unique(labels)]
    return sum(np.square(group - group.mean(axis=0)).sum() for group in groups)


def lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Run Lloyd's algorithm.

    Returns the final centers and a trace of each cluster's size, cost and shift per iteration.
    """
    trace = []
    for iteration in range(1, 21):
        labels, distances = assign(points, centers)
        previous_centers = centers
        centers = means(points, labels, centers)
        shifts = np.linalg.norm(centers - previous_centers, axis=1)
        for cluster, shift in enumerate(shifts):
            in_cluster = labels == cluster
            trace.append(
                (
                    iteration,
                    cluster,
                    in_cluster.sum(),
                    distances[in_cluster].sum(),
                    shift,
                )
            )
        if shifts.max() <= 1e-4:
            break
    return centers, trace


def quantile(values: np.ndarray, probability: float) -> np.ndarray:
    return np.sort(values, axis=0)[ceil(probability * len(values)) - 1]


def ranges(points: np.ndarray) -> np.ndarray:
    if not len(points):
        return np.zeros(points.shape[1])
    return quantile(points, 0.75) - quantile(points, 0.25)


def scale(points: np.ndarray, divisors: np.ndarray | None = None) -> np.ndarray:
    divisors = ranges(points) if divisors is None else divisors
    return np.divide(points, divisors, out=np.zeros_like(points), where=divisors != 0)


def components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and sign-normalized principal components, computed by SVD."""
    _, singular_values, vectors = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in vectors])
    return singular_values**2 / (len(points) - 1), vectors * signs[:, None]


def scores(points: np.ndarray, n_components: int) -> np.ndarray:
    return points @ components(points)[1][:n_components].T


def silhouettes(
    points: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    """Return each row's silhouette score from pairwise distances, or NaN for a single cluster."""
    membership = labels[:, None] == np.unique(labels)
    sizes = membership.sum(axis=0)
    if len(sizes) < 2:
        return np.full(len(points), np.nan)
    points = points - points[0]
    sq_norms = np.square(points).sum(axis=1)
    weights = membership.astype(float)
    totals = []
    for chunk in np.array_split(np.arange(len(points)), 1 + len(points) // 64):
        sq_distances = np.abs(
            sq_norms[chunk, None] + sq_norms - 2 * points[chunk] @ points.T
        )
        totals.append((sq_distances if squared else np.sqrt(sq_distances)) @ weights)
    totals = np.vstack(totals)
    own_cluster_size = membership @ sizes
    a = totals[membership] / np.maximum(own_cluster_size - 1, 1)
    b = np.where(membership, np.inf, totals / sizes).min(axis=1)
    is_nonzero = (own_cluster_size > 1) & (a != b)
    return np.divide(
        b - a, np.maximum(a, b), out=np.zeros(len(points)), where=is_nonzero
    )


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    def count_pairs(*labels: np.ndarray) -> float:
        sizes = np.unique(np.column_stack(labels), axis=0, return_counts=True)[1]
        return (sizes * (sizes - 1) / 2).sum()

    shared_pairs = count_pairs(labels_a, labels_b)
    pairs_a = count_pairs(labels_a)
    pairs_b = count_pairs(labels_b)
    if shared_pairs == pairs_a == pairs_b:
        return 1.0
    expected = pairs_a * pairs_b / count_pairs(np.zeros(len(labels_a)))
    return (shared_pairs - expected) / ((pairs_a + pairs_b) / 2 - expected)


def count_low_high_grades(rows: pd.DataFrame) -> tuple[int, int]:
    """Count rows with low (< 6) and high (>= 6) grades, ignoring non-finite grades."""
    grades = rows.quality[np.isfinite(rows.quality)]
    return (grades < 6).sum(), (grades >= 6).sum()
