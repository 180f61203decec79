"""Grade binning: low/high classes, or two to seven ordered bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import quoted
from cellarscope.functions.validity import is_finite
from cellarscope.schema import GRADE

HIGH_GRADE = 6
BAND_SCHEMES = range(2, 8)

# Schemes with two to five bands: the lower-bound predicate of each band after the first.
BAND_EDGES = {
    2: ("> 5",),
    3: ("> 4", "> 5"),
    4: (">= 5", "> 5", "> 6"),
    5: (">= 4", "> 4", "> 5", "> 6"),
}

# Schemes with six and seven bands assign one band per integer grade, from the lowest expected
# grade up to the last band. The six-band scheme pools grades above seven into a single band.
LOWEST_GRADE = 3
LAST_BAND = 10
POOLING_THRESHOLD = 7
POOLED_BAND = 5


def grade_band(n_bands: int, grade_col: str = GRADE) -> Column:
    """Return the grade's zero-based band in the ``n_bands`` scheme, or null if none applies."""
    if n_bands not in BAND_SCHEMES:
        raise ValueError(f"A band scheme has 2 to 7 bands, not {n_bands}")
    grade_expr = f"double({quoted(grade_col)})"
    if n_bands in BAND_EDGES:
        band_expr = " + ".join(
            f"int({grade_expr} {edge})" for edge in BAND_EDGES[n_bands]
        )
    else:
        offset = f"{grade_expr} - {LOWEST_GRADE}"
        band_expr = (
            f"if({offset} > -1 AND {offset} < {LAST_BAND + 1}, int({offset}), NULL)"
        )
        if n_bands == 6:
            band_expr = (
                f"if({grade_expr} > {POOLING_THRESHOLD}, {POOLED_BAND}, {band_expr})"
            )
    return F.when(is_finite(grade_col), F.expr(band_expr))


def is_low(grade_col: str = GRADE, threshold: float = HIGH_GRADE) -> Column:
    """Return true if the grade is finite and below the threshold."""
    return is_finite(grade_col) & (F.col(quoted(grade_col)) < threshold)


def is_high(grade_col: str = GRADE, threshold: float = HIGH_GRADE) -> Column:
    """Return true if the grade is finite and at or above the threshold."""
    return is_finite(grade_col) & (F.col(quoted(grade_col)) >= threshold)


def grade_class(grade_col: str = GRADE, threshold: float = HIGH_GRADE) -> Column:
    """Classify the grade as ``'low'`` or ``'high'``, or return null if it is not finite."""
    return F.when(is_low(grade_col, threshold), "low").when(
        is_high(grade_col, threshold), "high"
    )


def grade_class_counts(
    grade_col: str = GRADE, threshold: float = HIGH_GRADE, weight: str | None = None
) -> list[Column]:
    """Build the ``n``, ``n_low`` and ``n_high`` aggregates. Ungraded rows count only in ``n``.

    Args:
        weight: Name of the count column, for pre-aggregated input.
    """
    return [
        _count_if(F.lit(True), weight).alias("n"),
        _count_if(is_low(grade_col, threshold), weight).alias("n_low"),
        _count_if(is_high(grade_col, threshold), weight).alias("n_high"),
    ]


def confusion_counts(
    grade_col: str = GRADE,
    threshold: float = HIGH_GRADE,
    cluster: int = 0,
    weight: str | None = None,
) -> list[Column]:
    """Build four aggregates that count low and high grades inside and outside a cluster."""
    low = is_low(grade_col, threshold)
    high = is_high(grade_col, threshold)
    in_cluster = F.col("cluster") == cluster
    return [
        _count_if(low & in_cluster, weight).alias("low_in_cluster"),
        _count_if(low & ~in_cluster, weight).alias("low_outside_cluster"),
        _count_if(high & in_cluster, weight).alias("high_in_cluster"),
        _count_if(high & ~in_cluster, weight).alias("high_outside_cluster"),
    ]


def grade_partition_key(grade_col: str = GRADE) -> Column:
    """Return the grade with -0 normalised to 0, so both map to the same partition directory."""
    value = F.col(quoted(grade_col))
    return F.when(value == 0, F.abs(value)).otherwise(value)


def _count_if(condition: Column, weight: str | None) -> Column:
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))
