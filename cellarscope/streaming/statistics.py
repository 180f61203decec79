"""Running PCA and quartiles over the entire feed, computed from fixed-size summaries."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.functions.geometry import array_from_exprs
from cellarscope.functions.sql_text import quoted
from cellarscope.operators.components import Components
from cellarscope.operators.covariance import Covariance
from cellarscope.operators.features import usable
from cellarscope.operators.quantiles import approximate_quartiles
from cellarscope.schema import SELECTED_FEATURES
from cellarscope.streaming.feed import deduplicate_messages
from cellarscope.streaming.runner import start_snapshot_stream, run_streaming_job


def start_components(
    messages: DataFrame,
    output_dir: str,
    interval: str | None = None,
    features: Sequence[str] = SELECTED_FEATURES,
    count: int = 3,
) -> StreamingQuery:
    """Maintain ``components``: loadings and eigenvalues matching a batch PCA of all data so far.

    Spark merges the co-moments across batches, so only the small covariance matrix is decomposed.
    """
    quoted_cols = [quoted(name) for name in features]
    row_indices, col_indices = np.triu_indices(len(features))
    covariance_exprs = [
        f"covar_samp({quoted_cols[i]}, {quoted_cols[j]})"
        for i, j in zip(row_indices, col_indices)
    ]
    summary_df = _deduplicate_valid_messages(messages, features).agg(
        F.count("*"),
        F.array(*map(F.avg, quoted_cols)),
        array_from_exprs(covariance_exprs),
    )

    def compute_loadings(snapshot_df: DataFrame) -> DataFrame:
        ((n, mean, upper_triangle),) = snapshot_df.collect()
        matrix = np.zeros((len(features), len(features)))
        if n >= 2:
            matrix[row_indices, col_indices] = matrix[col_indices, row_indices] = (
                upper_triangle
            )
        components = Components.of(
            Covariance(features, n, np.array(mean, dtype=float), matrix)
        )
        loadings_df = components.loadings_table(snapshot_df.sparkSession, count)
        return loadings_df.withColumn("n", F.lit(n).cast("bigint")).coalesce(1)

    return start_snapshot_stream(
        summary_df, output_dir, "components", interval, compute_loadings
    )


def start_robust_stats(
    messages: DataFrame,
    output_dir: str,
    interval: str | None = None,
    features: Sequence[str] = SELECTED_FEATURES,
) -> StreamingQuery:
    """Maintain ``quartiles`` using one quantile sketch per feature, with 0.1% rank error."""
    quartiles_df = approximate_quartiles(
        _deduplicate_valid_messages(messages, features), features
    )
    return start_snapshot_stream(quartiles_df, output_dir, "quartiles", interval)


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the feed's selected features."""
    return run_streaming_job(spark, data_dir, "components", start_components)


def stream_robust_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and interquartile range of the feed's selected features."""
    return run_streaming_job(spark, data_dir, "quartiles", start_robust_stats)


def _deduplicate_valid_messages(
    messages: DataFrame, features: Sequence[str]
) -> DataFrame:
    features_df = usable(messages, features).select(
        "message_id", *map(quoted, features)
    )
    return deduplicate_messages(features_df)
