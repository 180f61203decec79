"""2-D histograms with equal-width bins spanning the data range."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import number, quoted
from cellarscope.runtime import checkpoint, create_local_df

_HISTOGRAM_SCHEMA = "x_bin int, y_bin int, x_from double, y_from double, n bigint"


def histogram_2d(
    df: DataFrame, x: str, y: str, bins: int = 10, weight: str | None = None
) -> DataFrame:
    """Compute a 2-D histogram of two finite columns, including empty cells.

    Each cell has ``x_bin``, ``y_bin``, lower edges ``x_from`` and ``y_from``, and count ``n``.
    Empty input yields no cells. Binning matches ``numpy.histogram2d``: the last bin includes its
    upper edge, and a constant axis is padded by 0.5 on both sides. Rows are pre-aggregated by
    (x, y), so low-cardinality axes, such as grade and cluster, need one scan and little storage.

    Args:
        weight: The column holding the counts, if the input is already aggregated.
    """
    axes = F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    if weight:
        pairs_df = df.select(*axes, F.col(weight).alias("count"))
    else:
        pairs_df = checkpoint(df.groupBy(*axes).count())
    x_range, y_range = _column_ranges(pairs_df, "x", "y")
    if x_range[0] is None:
        return create_local_df(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    x_edges = _lower_edges(*x_range, bins)
    y_edges = _lower_edges(*y_range, bins)
    cells = pairs_df.groupBy(_bin_by_edges("x", x_edges), _bin_by_edges("y", y_edges))
    counts = {(x_bin, y_bin): n for x_bin, y_bin, n in cells.sum("count").collect()}
    rows = [
        (x_bin, y_bin, x_edges[x_bin], y_edges[y_bin], counts.get((x_bin, y_bin), 0))
        for x_bin, y_bin in product(range(bins), repeat=2)
    ]
    return create_local_df(df.sparkSession, rows, _HISTOGRAM_SCHEMA)


def density_grid(
    df: DataFrame, x: str, y: str, bins: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Bin two continuous columns and return ``n`` per non-empty ``x_bin``, ``y_bin`` and group.

    The maximum falls in the last bin. A constant axis maps to the middle bin.
    """
    x_range, y_range = _column_ranges(df, x, y)
    cell = _bin_by_width(x, *x_range, bins).alias("x_bin"), _bin_by_width(
        y, *y_range, bins
    ).alias("y_bin")
    return df.groupBy(*cell, *by).agg(F.count("*").alias("n"))


def _column_ranges(df: DataFrame, *columns: str) -> Sequence[Sequence[float | None]]:
    return df.agg(
        *[F.struct(F.min(column), F.max(column)) for column in columns]
    ).first()


def _lower_edges(low: float, high: float, bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + index * ((high - low) / bins) for index in range(bins)]


def _bin_by_edges(column: str, lower_edges: Sequence[float]) -> Column:
    indicators = [f"int({quoted(column)} >= {number(edge)})" for edge in lower_edges]
    return F.expr(" + ".join(indicators)) - 1


def _bin_by_width(
    column: str, low: float | None, high: float | None, bins: int
) -> Column:
    if low == high:
        return F.lit(bins // 2).cast("int")
    bin_index = F.floor(bins * (F.col(column) - low) / (high - low))
    return F.least(bin_index, F.lit(bins - 1)).cast("int")
