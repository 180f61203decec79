"""Score incoming messages with a pre-fitted cluster model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.plans.inputs import load_style_model, read_valid_samples
from cellarscope.schema import SELECTED_FEATURES
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.feed import deduplicate_messages
from cellarscope.streaming.runner import run_streaming_job, start


def start_scoring(
    messages: DataFrame,
    model: ClusterModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each message to ``scored`` once, with its cluster and distance (null if invalid)."""
    output = OutputFolder(messages.sparkSession, output_dir)
    scored_df = model.score(messages).select(
        "message_id", "sample_id", "cluster", "sq_distance"
    )
    writer = deduplicate_messages(scored_df).writeStream.foreachBatch(
        output.table("scored").append
    )
    return start(writer, output, interval)


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to the nearer of two styles, scaling by the stored samples' IQRs."""
    scaler = fit_robust_scaler(read_valid_samples(spark, data_dir), SELECTED_FEATURES)
    # Without stored samples the IQRs are undefined, so use a model with no centers.
    model = load_style_model(spark, data_dir, 2 if scaler.n else 0).scaled_by(scaler)
    return run_streaming_job(spark, data_dir, "scored", start_scoring, model=model)
