"""Weekly and monthly metrics on the feed's distribution across clusters.

Messages are aggregated by event time (``tested_at``) with no lateness limit, so late data updates
earlier periods. Messages with a null ``tested_at`` are dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.functions.grades import confusion_counts
from cellarscope.functions.periods import month_start, week_start
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.features import usable
from cellarscope.plans.inputs import load_style_model
from cellarscope.runtime import create_local_df
from cellarscope.schema import GRADE
from cellarscope.sources.catalog import read_table
from cellarscope.streaming.feed import deduplicate_messages
from cellarscope.streaming.runner import start_snapshot_stream, run_streaming_job


def start_weekly_confusion(
    messages: DataFrame,
    model: ClusterModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``weekly_confusion``: low and high grade counts inside and outside cluster 0."""
    valid_df = usable(messages, [*model.features, GRADE]).dropna(subset=["tested_at"])
    assigned_df = model.assign(valid_df).select(
        "message_id", week_start("tested_at").alias("week_start"), GRADE, "cluster"
    )
    weekly_counts_df = (
        deduplicate_messages(assigned_df).groupBy("week_start").agg(*confusion_counts())
    )
    return start_snapshot_stream(
        weekly_counts_df, output_dir, "weekly_confusion", interval
    )


def start_cluster_drift(
    messages: DataFrame,
    samples: DataFrame,
    model: ClusterModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``cluster_drift``: monthly cluster shares and mean squared distances.

    ``base_share`` and ``base_mean_sq_distance`` are the same metrics computed on ``samples``.
    """
    baseline_df = _compute_baseline(samples, model)
    valid_df = usable(messages, model.features).dropna(subset=["tested_at"])
    assigned_df = model.assign(valid_df).select(
        "message_id",
        month_start("tested_at").alias("month_start"),
        "cluster",
        "sq_distance",
    )
    grouped = deduplicate_messages(assigned_df).groupBy("month_start", "cluster")
    metrics_df = grouped.agg(
        F.count("*").alias("n"), F.avg("sq_distance").alias("mean_sq_distance")
    )

    def compare_to_baseline(snapshot_df: DataFrame) -> DataFrame:
        share = F.col("n") / F.sum("n").over(Window.partitionBy("month_start"))
        return snapshot_df.join(F.broadcast(baseline_df), "cluster", "left").select(
            "month_start",
            "cluster",
            "n",
            share.alias("share"),
            "mean_sq_distance",
            F.coalesce("base_share", F.lit(0.0)).alias("base_share"),
            "base_mean_sq_distance",
        )

    return start_snapshot_stream(
        metrics_df, output_dir, "cluster_drift", interval, compare_to_baseline
    )


def stream_weekly_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of the feed's low and high grades across the first two styles."""
    model = load_style_model(spark, data_dir, 2)
    return run_streaming_job(
        spark, data_dir, "weekly_confusion", start_weekly_confusion, model=model
    )


def stream_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's monthly drift metrics per style, with the stored samples as baseline."""
    samples = read_table(spark, data_dir, "lab_samples")
    model = load_style_model(spark, data_dir)
    return run_streaming_job(
        spark,
        data_dir,
        "cluster_drift",
        start_cluster_drift,
        samples=samples,
        model=model,
    )


def _compute_baseline(samples: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the share and mean squared distance of each non-empty cluster."""
    grouped = model.assign(usable(samples, model.features)).groupBy("cluster")
    cluster_stats = grouped.agg(F.count("*"), F.avg("sq_distance")).collect()
    total = sum(n for _, n, _ in cluster_stats)
    rows = [(cluster, n / total, distance) for cluster, n, distance in cluster_stats]
    schema = "cluster int, base_share double, base_mean_sq_distance double"
    return create_local_df(samples.sparkSession, rows, schema)
