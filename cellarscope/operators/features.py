"""Feature validation and vector assembly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import array_from_exprs, feature_name, vector
from cellarscope.functions.validity import first_invalid_column, is_finite
from cellarscope.operators.scaling import RobustScaler


def usable(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter to rows whose features are all finite, as required for model fitting."""
    return df.filter(is_finite(*features))


def get_invalid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return invalid rows, with ``bad_feature`` naming the first null, NaN or infinite feature."""
    return df.filter(~is_finite(*features)).withColumn(
        "bad_feature", first_invalid_column(features)
    )


def assemble(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Add the features as one dense array of doubles, in the order given."""
    return df.withColumn(output_col, vector(features).cast("array<double>"))


def with_vectors(df: DataFrame, scaler: RobustScaler) -> DataFrame:
    """Add the scaler's features as the vector columns ``features`` and ``scaled_features``."""
    return assemble(df, scaler.features).withColumn(
        "scaled_features", array_from_exprs(scaler.formulas())
    )


def explode_vector(
    df: DataFrame, features: Sequence[str], column: str = "features"
) -> DataFrame:
    """Explode a vector column into rows of ``position_no``, ``feature`` and ``feature_value``."""
    other_cols = [name for name in df.columns if name != column]
    exploded_df = df.select(
        *other_cols, F.posexplode(column).alias("position_no", "feature_value")
    )
    name = feature_name(features, "position_no").alias("feature")
    return exploded_df.select(*other_cols, "position_no", name, "feature_value")
