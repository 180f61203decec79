"""Agreement metrics for two clusterings of the same rows, based on their contingency table."""

from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame

from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import PointBlocks
from cellarscope.runtime import collect_bounded

MAX_LABEL_COMBINATIONS = 100_000


def joint_counts(
    df: DataFrame, column_pairs: Sequence[tuple[Column, Column]]
) -> list[np.ndarray]:
    """Compute a contingency table for each pair of label columns in a single pass.

    Labels are small non-negative integers. Rows with a null label are excluded from that pair's
    table.
    """
    label_cols = [column for pair in column_pairs for column in pair]
    counts_df = df.groupBy(*label_cols).count()
    rows = collect_bounded(counts_df, MAX_LABEL_COMBINATIONS, "combinations of labels")
    n_labels = 1 + max((label or 0 for row in rows for label in row[:-1]), default=0)
    tables = [np.zeros((n_labels, n_labels), np.int64) for _ in column_pairs]
    for *labels, count in rows:
        for table, row_label, col_label in zip(tables, labels[::2], labels[1::2]):
            if row_label is not None and col_label is not None:
                table[row_label, col_label] += count
    return tables


def model_joint_counts(
    blocks: PointBlocks, models: Sequence[ClusterModel], reference: ClusterModel
) -> np.ndarray:
    """Compute each model's contingency table against ``reference`` in a single pass."""
    shape = len(models), max(model.k for model in models), reference.k

    def count_label_pairs(points: np.ndarray) -> np.ndarray:
        reference_labels = reference.nearest(points)[0]
        bin_ids = [
            model.nearest(points)[0] * reference.k + reference_labels
            for model in models
        ]
        return np.array(
            [np.bincount(ids, minlength=shape[1] * shape[2]) for ids in bin_ids], float
        )

    return blocks.total(count_label_pairs, shape).astype(np.int64)


def purity(counts: np.ndarray) -> float | None:
    """Return cluster purity (sum of row maxima over the total), or None for under two samples."""
    return float(counts.max(axis=1).sum() / counts.sum()) if counts.sum() >= 2 else None


def adjusted_rand_index(counts: np.ndarray) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) from a contingency table.

    The score is 1 for identical clusterings and about 0 for independent ones. Pairs are counted
    with Python integers, which stay exact for any number of rows.
    """

    def count_pairs(sizes: np.ndarray) -> int:
        return sum(comb(size, 2) for size in np.ravel(sizes).tolist())

    joint_pairs = count_pairs(counts)
    n_pairs = count_pairs(counts.sum())
    row_pairs = count_pairs(counts.sum(axis=1))
    col_pairs = count_pairs(counts.sum(axis=0))
    if joint_pairs == row_pairs == col_pairs:
        return 1.0
    chance_term = row_pairs * col_pairs
    return (
        2
        * (joint_pairs * n_pairs - chance_term)
        / ((row_pairs + col_pairs) * n_pairs - 2 * chance_term)
    )
