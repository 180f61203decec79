"""Per-group K-means that handles skewed group sizes.

All groups are initialized by splitting at the mean of the highest-variance feature and share the
same stopping criteria, so results do not depend on the execution path. Each small group is fitted
in a single task. Large groups are cached without repartitioning and fitted together by iterative
aggregation. Models are stored as DataFrame rows and never collected to the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cellarscope.functions.geometry import (
    element_exprs,
    argmin_label,
    min_of_columns,
    squared_distance,
    vector,
)
from cellarscope.functions.sql_text import quoted
from cellarscope.operators.blocks import to_point_matrix
from cellarscope.operators.joins import GroupTable, large_groups
from cellarscope.operators.kernels import fit_groups
from cellarscope.operators.kmeans import UNTIL_CONVERGED, StoppingCriteria
from cellarscope.runtime import cached, checkpoint

MAX_TASK_ROWS = 50_000


def fit_kmeans_per_group(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    k: int = 2,
    stop: StoppingCriteria = UNTIL_CONVERGED,
    max_task_rows: int = MAX_TASK_ROWS,
) -> GroupTable:
    """Fit each group and return its key, ``n_total`` and up to k non-empty cluster ``centers``.

    Args:
        max_task_rows: Largest group size to fit in a single task. Does not affect the result.
    """
    skewed_groups = large_groups(df, key, max_task_rows)
    models_df = _fit_in_tasks(skewed_groups.exclude(df), features, key, k, stop)
    if skewed_groups.groups:
        with cached(
            skewed_groups.attach(df).select(key, *map(quoted, features))
        ) as skewed_df:
            initial_models = _init_by_bisection(skewed_df, features, skewed_groups, k)
            for fitted_df in _run_lloyd_iterations(
                skewed_df, features, initial_models, k, stop
            ):
                models_df = models_df.unionByName(fitted_df)
    return GroupTable(models_df, key)


def assign_per_group(
    df: DataFrame, features: Sequence[str], models: GroupTable, k: int
) -> DataFrame:
    """Add ``n_total``, ``centers``, ``cluster`` and ``sq_distance`` using each group's model."""
    distances = {
        f"_distance_{cluster}": squared_distance(
            features, element_exprs(f"get(centers, {cluster})", len(features))
        )
        for cluster in range(k)
    }
    assignment = {
        "cluster": argmin_label(dict(enumerate(distances))),
        "sq_distance": min_of_columns(list(distances)),
    }
    return (
        models.attach(df)
        .withColumns(distances)
        .withColumns(assignment)
        .drop(*distances)
    )


def _fit_in_tasks(
    df: DataFrame, features: Sequence[str], key: str, k: int, stop: StoppingCriteria
) -> DataFrame:
    """Fit groups of bounded size. A Python worker holds at most one batch and one group."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, points in _iter_complete_groups(batches):
            centers, non_empty = fit_groups(
                points, groups["n_total"].to_numpy(), k, **vars(stop)
            )
            centroids = pa.array(
                [group[mask].tolist() for group, mask in zip(centers, non_empty)]
            )
            yield from groups.append_column("centers", centroids).to_batches()

    # Send individual rows: with one list per group, a batch would hold thousands of groups.
    # The window makes each group's rows contiguous, and its count gives the group boundaries.
    n_total = F.count("*").over(Window.partitionBy(key)).alias("n_total")
    points_df = df.select(key, n_total, vector(features).alias("point"))
    schema = points_df.drop("point").schema.add(
        "centers", ArrayType(ArrayType(DoubleType()))
    )
    return points_df.mapInArrow(fit_partition, schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the keys, sizes and points of the groups completed by each batch."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        sizes = table["n_total"].to_numpy()
        starts = []
        end = 0
        while end < len(sizes) and end + sizes[end] <= len(sizes):
            starts.append(end)
            end += sizes[end]
        if starts:
            points = to_point_matrix(table["point"][:end].combine_chunks())
            yield table.drop_columns("point").take(starts), points.astype(float)
        pending_batches = table.slice(end).to_batches()


def _init_by_bisection(
    rows: DataFrame, features: Sequence[str], groups: GroupTable, k: int
) -> GroupTable:
    """Initialize centroids by splitting each group k - 1 times and averaging each part.

    Each split is at the mean of the part and feature with the largest sum of squared deviations.
    """
    key, columns = groups.key, _as_doubles(features)
    splits, part = [], F.lit(0)
    for new_part in range(1, k):
        candidates = [
            F.struct(
                (-F.count("*") * F.var_pop(column)).alias("narrowness"),
                F.col("part"),
                F.lit(position).alias("position"),
                F.avg(column).alias("mean"),
            )
            for position, column in enumerate(columns)
        ]
        parts = (
            groups.attach(rows)
            .withColumn("part", part)
            .groupBy(key, "n_total", *splits, "part")
        )
        part_splits_df = parts.agg(F.array_min(F.array(*candidates)).alias("widest"))
        split = f"cut_{new_part}"
        best_df = part_splits_df.groupBy(key, "n_total", *splits).agg(
            F.min("widest").alias(split)
        )
        groups = GroupTable(best_df, key)
        splits = [*splits, split]
        is_above_mean = F.array(*columns)[F.col(f"{split}.position")] > F.col(
            f"{split}.mean"
        )
        part = F.when(
            (part == F.col(f"{split}.part")) & is_above_mean, new_part
        ).otherwise(part)

    parts = groups.attach(rows).groupBy(key, "n_total", part.alias("part"))
    means = parts.agg(F.array(*map(F.avg, columns)).alias("mean")).groupBy(
        key, "n_total"
    )
    centers = F.sort_array(F.collect_list(F.struct("part", "mean")))["mean"]
    return GroupTable(
        means.agg(centers.alias("centers"), F.lit(False).alias("still")), key
    )


def _run_lloyd_iterations(
    rows: DataFrame,
    features: Sequence[str],
    models: GroupTable,
    k: int,
    stop: StoppingCriteria,
) -> Iterator[DataFrame]:
    """Yield the models finalized in each iteration. A group's last pass drops empty clusters."""
    key = models.key
    for remaining in reversed(range(stop.max_iterations + 1)):
        updates = checkpoint(
            _compute_center_updates(
                assign_per_group(rows, features, models, k), features, key
            )
        )
        is_final = F.col("still") | F.lit(not remaining)
        current, updated = (
            F.col(f"filled.{name}").alias("centers") for name in ("center", "mean")
        )
        yield updates.filter(is_final).select(key, "n_total", current)
        converged = (F.col("shift") <= stop.max_shift).alias("still")
        models = GroupTable(
            updates.filter(~is_final).select(key, "n_total", updated, converged), key
        )
        if not models.groups:
            return


def _compute_center_updates(
    assigned_df: DataFrame, features: Sequence[str], key: str
) -> DataFrame:
    """Compute each non-empty cluster's centroid and mean, and the maximum ``shift`` per group."""
    center = [
        F.first(F.expr(expr))
        for expr in element_exprs("centers[cluster]", len(features))
    ]
    mean = [F.avg(column) for column in _as_doubles(features)]
    clusters_df = assigned_df.groupBy(key, "n_total", "still", "cluster").agg(
        F.array(*center).alias("center"),
        F.array(*mean).alias("mean"),
        F.sqrt(sum((new - old) ** 2 for old, new in zip(center, mean))).alias("shift"),
    )
    return clusters_df.groupBy(key, "n_total", "still").agg(
        F.max("shift").alias("shift"),
        F.sort_array(F.collect_list(F.struct("cluster", "center", "mean"))).alias(
            "filled"
        ),
    )


def _as_doubles(features: Sequence[str]) -> list[Column]:
    return [F.col(quoted(name)).cast("double") for name in features]
