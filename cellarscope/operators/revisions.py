"""Deduplicate redelivered messages and resolve re-tested samples to their latest revision.

A sample's latest message has the highest ``revision``, with ties broken by highest ``message_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.runtime import checkpoint

RECENCY_COLUMNS = ("revision", "message_id")


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id``. Partial aggregation drops duplicates before the shuffle."""
    return df.dropDuplicates(["message_id"])


def get_latest_messages(df: DataFrame) -> DataFrame:
    """Return the latest message for each sample. Each task shuffles at most one row per sample."""
    payload_cols = [
        name for name in df.columns if name not in ("sample_id", *RECENCY_COLUMNS)
    ]
    latest_df = df.groupBy("sample_id").agg(
        F.max(F.struct(*RECENCY_COLUMNS, *payload_cols)).alias("newest")
    )
    return latest_df.select("sample_id", "newest.*").select(*df.columns)


def merge_latest_messages(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest message across both inputs for each sample in ``df``.

    Both inputs must have the same columns. The result is checkpointed to the shared directory so
    it is computed only once.
    """
    if not existing_df.isEmpty():
        matched_df = existing_df.join(
            df.select("sample_id").distinct(), "sample_id", "left_semi"
        )
        df = df.unionByName(matched_df)
    return checkpoint(get_latest_messages(df))
