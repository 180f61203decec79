"""Helpers for starting resumable streaming queries with disk-backed state."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellarscope.runtime import is_local_mode, new_run_dir
from cellarscope.sources.catalog import stream_table
from cellarscope.sources.outputs import OutputFolder

# State holds an entry for every message or sample ever seen, so it is stored on disk. These
# defaults are scoped to the query and never override values set on the session.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_STATE_PARTITIONS = 200


def start(
    writer: DataStreamWriter, output: OutputFolder, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the output directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output.path}/checkpoint"
    )
    defaults = {
        **_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": _get_state_partition_count(output.spark),
    }
    conf = output.spark.conf
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, defaults[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def start_snapshot_stream(
    aggregate_df: DataFrame,
    output_dir: str,
    table_name: str,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Overwrite a table after each batch with a small, optionally transformed, aggregate."""
    output = OutputFolder(aggregate_df.sparkSession, output_dir)

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        output.table(table_name).replace(
            transform(snapshot_df) if transform else snapshot_df, batch_id=batch_id
        )

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(
        write_snapshot
    )
    return start(writer, output, interval)


def run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_job: Callable[..., StreamingQuery],
    **job_kwargs,
) -> DataFrame:
    """Run a ``start_*`` function over all of ``lab_arrivals`` and return its output table."""
    output = OutputFolder(spark, new_run_dir(spark, table_name))
    feed_df = stream_table(spark, data_dir, "lab_arrivals")
    start_job(feed_df, output_dir=output.path, **job_kwargs).awaitTermination()
    return output.read(table_name)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count: one per core, subject to a minimum on clusters.

    The count is fixed when the query first starts, so the minimum leaves room to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_STATE_PARTITIONS)
