"""Wrappers for MLlib's scaler and K-means, for users who need its centres or its vector type."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import numpy as np
from pyspark.ml import feature
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import vector
from cellarscope.functions.sql_text import quoted
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import pack_blocks
from cellarscope.operators.kmeans import Clustering, measure
from cellarscope.operators.scaling import RobustScaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.runtime import cached

# MLlib caches each partition as one block of objects, at about 130 bytes per seven-feature row.
MAX_PARTITION_ROWS = 500_000


def with_ml_vector(
    df: DataFrame, features: Sequence[str], output: str = "features"
) -> DataFrame:
    """Add the features as an MLlib vector column for use in any ``pyspark.ml`` stage."""
    return df.withColumn(output, array_to_vector(vector(features)))


def fit_mllib_scaler(df: DataFrame, features: Sequence[str]) -> RobustScaler:
    """Fit a scaler using MLlib's approximate interquartile ranges, or zeros for empty input."""
    n, ranges = df.count(), np.zeros(len(features))
    if n:
        scaler = feature.RobustScaler(inputCol="features", outputCol="scaled")
        ranges = scaler.fit(
            with_ml_vector(df, features).select("features")
        ).range.toArray()
    return RobustScaler(tuple(features), tuple(ranges.tolist()), n)


def fit_mllib_kmeans(
    df: DataFrame, features: Sequence[str], spec: KMeansSpec
) -> Clustering:
    """Fit with MLlib's defaults: k-means|| initialisation, 20 iterations and tolerance 0.0001.

    MLlib samples initial centres per partition. They match those from running MLlib directly on
    ``df`` unless a partition exceeds ``MAX_PARTITION_ROWS``, which triggers a repartition.
    """
    scaled_df = spec.scaler.transform(df) if spec.scaler else df
    with _bounded_partitions(scaled_df.select(*map(quoted, features))) as bounded_df:
        vectors_df = with_ml_vector(bounded_df, features).select("features")
        # MLlib fails on fewer than two rows, so use the rows themselves as centres in that case.
        centers = [row.features.toArray() for row in vectors_df.take(2)]
        if len(centers) == 2:
            centers = KMeans(k=spec.k, seed=spec.seed).fit(vectors_df).clusterCenters()
    model = ClusterModel(
        features, np.reshape(centers, (-1, len(features))), spec.scaler
    )
    return measure(pack_blocks(df, features), [model])[0]


@contextmanager
def _bounded_partitions(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df``, repartitioned if needed to keep partitions within ``MAX_PARTITION_ROWS``."""
    sizes_df = df.groupBy(F.spark_partition_id()).count()
    n, max_size, n_nonempty = sizes_df.agg(
        F.sum("count"), F.max("count"), F.count("*")
    ).first()
    if not n or max_size <= MAX_PARTITION_ROWS:
        yield df
        return
    # Repartitioning balances rows only approximately, so target half the limit.
    n_partitions = max(ceil(2 * n / MAX_PARTITION_ROWS), n_nonempty)
    # Row order after a shuffle is nondeterministic; sort so seeded initialisation is reproducible.
    with cached(
        df.repartition(n_partitions).sortWithinPartitions(*map(quoted, df.columns))
    ) as sorted_df:
        yield sorted_df
