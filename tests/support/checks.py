"""Shared test assertions."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pytest import approx

from tests.support import brute_force
from tests.support.lab import LabDataset

_SQL_TYPES = {"int": "integer", "string": "varchar", "timestamp_ntz": "timestamp"}


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match within a float tolerance, ignoring order. Null and NaN are distinct."""
    rows = sorted(actual.collect(), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(rows) == len(expected)
    for row, expected_row in zip(rows, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def assert_matches_sql(actual: DataFrame, lab: LabDataset, sql: str) -> None:
    expected = lab.database.sql(sql)
    columns = [(name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in actual.dtypes]
    assert columns == [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert_rows_equal(actual, expected.fetchall())


def assert_approx_quantile(
    values: np.ndarray, probability: float, actual: float
) -> None:
    """Assert that ``actual`` is in ``values`` with a rank error of at most 0.1% plus one row."""
    min_rank = (values < actual).sum() + 1
    max_rank = (values <= actual).sum()
    rank_tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def assert_quartiles(
    result: pd.DataFrame, rows: pd.DataFrame, features: Sequence[str]
) -> None:
    assert sorted(result.feature) == (sorted(features) if len(rows) else [])
    for record in result.to_dict("records"):
        assert record["n"] == len(rows)
        assert record["q1"] <= record["median"] <= record["q3"]
        for name, probability in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            assert_approx_quantile(
                rows[record["feature"]].to_numpy(float), probability, record[name]
            )


def assert_converged(
    points: np.ndarray, centers: np.ndarray, k: int, max_gain: float
) -> tuple[np.ndarray, np.ndarray]:
    """Assert that recomputing the centers gives a relative cost reduction of at most ``max_gain``.

    Expects k non-empty clusters, or one per distinct point if there are fewer than k.
    Returns each point's cluster label and squared distance to its center.
    """
    assert len(centers) == min(k, len(np.unique(points, axis=0)))
    if not len(points):
        return np.empty(0, int), np.empty(0)
    labels, distances = brute_force.assign(points, centers)
    assert set(labels) == set(range(len(centers)))
    gain = distances.sum() - brute_force.inertia(points, labels)
    assert gain <= max_gain * distances.sum() + 1e-9
    return labels, distances


def assert_good_clusters(
    points: np.ndarray,
    labels: np.ndarray,
    k: int,
    min_agreement: float,
    max_inertia: float,
) -> None:
    """Assert that cluster assignments are consistent and inertia is at most ``max_inertia``.

    Identical points must share a cluster, and the fraction of points assigned to their
    nearest cluster mean must be at least ``min_agreement``.
    """
    n_distinct = len(np.unique(points, axis=0))
    assert set(labels) == set(range(min(k, n_distinct)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == n_distinct
    if len(points):
        means = brute_force.means(points, labels, points[: min(k, n_distinct)])
        assert (brute_force.assign(points, means)[0] == labels).mean() >= min_agreement
    assert brute_force.inertia(points, labels) <= max_inertia + 1e-9


def mean_split_inertia(points: np.ndarray, split_values: np.ndarray) -> float:
    """Return the inertia after splitting the points at the mean of ``split_values``."""
    return (
        brute_force.inertia(points, split_values > split_values.mean())
        if len(points)
        else 0.0
    )


def quantile_split_inertia(
    points: np.ndarray, split_values: np.ndarray, k: int
) -> float:
    """Return the inertia after splitting into k equal-frequency bins by ``split_values``."""
    return brute_force.inertia(
        points, split_values.argsort().argsort() * k // max(len(points), 1)
    )


def close_to(expected, tolerance: float = 1e-9):
    return approx(expected, rel=1e-9, abs=tolerance, nan_ok=True)


def _row_sort_key(row: Sequence) -> list:
    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 1, 0)
        return (2, round(value, 5) if isinstance(value, float) else value)

    return [value_sort_key(value) for value in row]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right
