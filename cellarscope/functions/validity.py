"""Validity checks for numeric values. Finite means not null, not NaN and not infinite."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import quoted


def is_finite(*columns: str) -> Column:
    """Return true if all the columns are finite and false otherwise, never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    checks = [
        f"{name} IS NOT NULL AND abs({name}) < float('inf')"
        for name in map(quoted, columns)
    ]
    return F.expr(" AND ".join(checks))


def is_finite_vector(column: str, size: int) -> Column:
    """Return true if the array column has exactly ``size`` elements, all of them finite."""
    name = quoted(column)
    return F.expr(
        f"{name} IS NOT NULL AND size({name}) = {size}"
        f" AND forall({name}, x -> x IS NOT NULL AND abs(x) < float('inf'))"
    )


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    name = quoted(column)
    return F.expr(f"if(abs({name}) < float('inf'), double({name}), NULL)")


def first_invalid_column(columns: Sequence[str]) -> Column:
    """Return the name of the first non-finite column, or null if all are finite."""
    return F.coalesce(*[F.when(~is_finite(name), name) for name in columns])
