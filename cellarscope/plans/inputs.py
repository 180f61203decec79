"""Input readers shared by the queries."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cellarscope.functions.validity import is_finite_vector
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.features import usable
from cellarscope.runtime import collect_bounded
from cellarscope.schema import SELECTED_FEATURES
from cellarscope.sources.catalog import read_table

MAX_STYLES = 4096
EMBEDDING_DIM = 64


def read_valid_samples(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SELECTED_FEATURES
) -> DataFrame:
    """Read the stored samples whose features are all finite."""
    return usable(read_table(spark, data_dir, "lab_samples"), features)


def read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings that have the expected dimension and only finite values."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.filter(is_finite_vector("embedding", EMBEDDING_DIM))


def read_styles(spark: SparkSession, data_dir: str) -> list[Row]:
    """Read the predefined style profiles sorted by ``center_id``; list indices are cluster IDs."""
    styles = collect_bounded(
        read_table(spark, data_dir, "given_centers"), MAX_STYLES, "styles"
    )
    return sorted(styles, key=lambda style: style.center_id)


def build_style_model(
    styles: Sequence[Row], features: Sequence[str] = SELECTED_FEATURES
) -> ClusterModel:
    """Build a cluster model with the style profiles as centers, in raw units."""
    centers = [[style[name] for name in features] for style in styles]
    return ClusterModel(features, np.reshape(centers, (len(styles), len(features))))


def load_style_model(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> ClusterModel:
    """Load the first k styles (all by default) as a cluster model on the selected features."""
    return build_style_model(read_styles(spark, data_dir)[:k])


def assign_samples_to_styles(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Assign each valid sample to the nearest of the first k styles (all by default)."""
    return load_style_model(spark, data_dir, k).assign(
        read_valid_samples(spark, data_dir)
    )
