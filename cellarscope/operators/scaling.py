"""Feature scaling and centring."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import number, quoted
from cellarscope.operators.joins import GroupTable, large_groups
from cellarscope.operators.quantiles import (
    QUARTILE_LEVELS,
    approximate_quartiles,
    exact_quartiles,
    quantile_rank_expr,
)

# Groups up to this size are sorted in memory, using a few megabytes per group.
MAX_SORTED_GROUP_ROWS = 50_000


@dataclass(frozen=True)
class RobustScaler:
    """Divides each feature by its interquartile range (IQR), without centring or clipping.

    A feature whose IQR is 0 scales to 0 in every row.

    Attributes:
        n: The number of rows used to fit the scaler.
    """

    features: tuple[str, ...]
    ranges: tuple[float, ...]
    n: int

    @property
    def divisors(self) -> np.ndarray:
        """The IQRs, with zeros replaced by infinity."""
        return np.where(self.ranges, self.ranges, np.inf)

    def formulas(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            f"{quoted(name)} / {number(iqr)}" if iqr else number(0)
            for name, iqr in zip(self.features, self.ranges)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return df.withColumns(dict(zip(self.features, map(F.expr, self.formulas()))))

    def scale(self, points: np.ndarray) -> np.ndarray:
        """Scale an array that has one point per row."""
        return points / self.divisors


def fit_robust_scaler(
    df: DataFrame, features: Sequence[str], exact: bool = True
) -> RobustScaler:
    """Fit a scaler from exact quartiles, or single-pass sketches with rank error under 0.1%."""
    compute_quartiles = exact_quartiles if exact else approximate_quartiles
    quartile_rows = compute_quartiles(df, features).collect()
    ranges = {row.feature: row.iqr for row in quartile_rows}
    return RobustScaler(
        features=tuple(features),
        ranges=tuple(ranges.get(name, 0.0) for name in features),
        n=quartile_rows[0].n if quartile_rows else 0,
    )


def robust_scale_per_group(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    max_group_rows: int = MAX_SORTED_GROUP_ROWS,
) -> DataFrame:
    """Divide each feature by its exact per-group interquartile range.

    Small groups are sorted in memory. Large groups, which may be arbitrarily skewed, use bucket
    counts to find their quartiles.
    """
    large = large_groups(df, key, max_group_rows)
    iqr_df = _iqr_by_sorting(large.exclude(df), features, key)
    if large.groups:
        iqr_df = iqr_df.unionByName(_iqr_by_counting(large.attach(df), features, key))
    scaled_cols = {
        name: F.expr(f"coalesce(try_divide({quoted(name)}, _ranges[{position}]), 0)")
        for position, name in enumerate(features)
    }
    return (
        GroupTable(iqr_df, key)
        .attach(df)
        .withColumns(scaled_cols)
        .drop("n_total", "_ranges")
    )


def subtract_means(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Centre each feature on its mean, leaving its variance unchanged."""
    columns = [F.col(quoted(name)).cast("double") for name in features]
    means = df.agg(*map(F.avg, columns)).first()
    return df.withColumns(
        {
            name: column - F.lit(mean)
            for name, column, mean in zip(features, columns, means)
        }
    )


def _iqr_by_sorting(df: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    sorted_values = [F.sort_array(F.collect_list(quoted(name))) for name in features]
    # Partial aggregation does not shrink collect_list data, so shuffle the raw rows instead.
    grouped = df.repartition(key).groupBy(key)
    values_df = grouped.agg(
        F.count("*").alias("n_total"), F.array(*sorted_values).alias("_values")
    )
    q1, q3 = (
        f"double(element_at(sorted, int({quantile_rank_expr(QUARTILE_LEVELS[name], 'n_total')})))"
        for name in ("q1", "q3")
    )
    ranges = F.expr(f"transform(_values, sorted -> {q3} - {q1})")
    return values_df.select(key, "n_total", ranges.alias("_ranges"))


def _iqr_by_counting(df: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    ranges = [
        F.max(F.when(F.col("feature") == name, F.col("iqr"))) for name in features
    ]
    grouped = exact_quartiles(df, features, [key]).groupBy(key)
    return grouped.agg(F.max("n").alias("n_total"), F.array(*ranges).alias("_ranges"))
