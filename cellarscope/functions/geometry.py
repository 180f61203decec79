"""Vector arithmetic on scalar columns, written out term by term so that it is compiled."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import number, quoted

# Features are a list of numeric columns, or the name of one array column.
Features = Sequence[str] | str

# Formulas with more terms than this outgrow the JVM's compiler, and run faster on Arrow batches.
MAX_FORMULA_TERMS = 96


def should_inline_sql(features: Features, vectors: int) -> bool:
    """Whether arithmetic of the features with so many vectors should be written out as SQL."""
    return (
        not isinstance(features, str) and len(features) * vectors <= MAX_FORMULA_TERMS
    )


def array_from_exprs(formulas: Iterable[str]) -> Column:
    """An array of the values of SQL expressions."""
    return F.expr(f"array({', '.join(formulas)})")


def vector(features: Features) -> Column:
    """The features as one array, in their order and their stored type."""
    if isinstance(features, str):
        return F.col(quoted(features))
    return array_from_exprs(map(quoted, features))


def feature_name(features: Sequence[str], position: str) -> Column:
    """The name of the feature at a position that is counted from 0."""
    return F.lit(list(features))[F.col(position)]


def element_exprs(array: str, width: int) -> list[str]:
    """SQL for each element of an array expression."""
    return [f"{array}[{position}]" for position in range(width)]


def array_to_columns(array: str, names: Sequence[str]) -> list[Column]:
    """The elements of an array expression as columns with the given names."""
    return [
        F.expr(value).alias(name)
        for value, name in zip(element_exprs(array, len(names)), names)
    ]


def squared_distance(columns: Sequence[str], point: Sequence[float | str]) -> Column:
    """Squared Euclidean distance to a point whose coordinates are numbers or SQL."""
    coordinates = [
        value if isinstance(value, str) else number(value) for value in point
    ]
    gaps = [
        f"({quoted(name)} - {value})"
        for name, value in zip(columns, coordinates, strict=True)
    ]
    return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps))


def dot(columns: Sequence[str], weights: Sequence[float]) -> Column:
    """Dot product with fixed weights."""
    terms = zip(map(quoted, columns), map(number, weights), strict=True)
    return F.expr(" + ".join(f"{name} * {weight}" for name, weight in terms))


def min_of_columns(columns: Sequence[str]) -> Column:
    """The smallest value among one or more columns, skipping nulls."""
    return F.expr(f"least({', '.join(map(quoted, columns))}, NULL)")


def argmin_label(columns: Mapping[int, str]) -> Column:
    """The label of the column with the smallest value; ties go to the lowest label.

    It is never null, so a join on it adds no null test that would repeat the formulas behind it.
    """
    names = {label: quoted(columns[label]) for label in sorted(columns)}
    least = f"least({', '.join(names.values())}, NULL)"
    branches = " ".join(f"WHEN {name} THEN {label}" for label, name in names.items())
    return F.expr(f"CASE {least} {branches} ELSE {min(names)} END")
