"""The twelve-field schema of a laboratory sample, and the feature sets derived from it."""

from collections.abc import Iterable

from cellarscope.functions.sql_text import quoted

# The eleven measurements, in the column order of the export files.
MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)

# The seven measurements used as clustering features by default.
SELECTED_FEATURES = (
    "volatile_acidity",
    "residual_sugar",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "alcohol",
)

# The tasting grade. It is the label for evaluating clusters, so it is never a feature.
GRADE = "quality"

FIELDS = (*MEASUREMENTS, GRADE)


def build_ddl(column_names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same data type."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in column_names)


FIELD_SCHEMA = build_ddl(FIELDS, "float")
