"""Streaming ingestion that parses, validates and clusters export files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.features import get_invalid_rows, usable
from cellarscope.plans.inputs import load_style_model
from cellarscope.runtime import cached, run_concurrently, new_run_dir
from cellarscope.sources.exports import stream_exports_from_table, parse_typed_rows
from cellarscope.sources.journal import StoredTable
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.runner import start


def start_file_ingest(
    lines: DataFrame, model: ClusterModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid rows with their cluster to ``clustered``, and invalid rows to ``quarantine``.

    Args:
        lines: A stream of ``file_id`` and ``raw_line``, e.g. from ``stream_exports_from_folder``.
    """
    output = OutputFolder(lines.sparkSession, output_dir)
    parsed = parse_typed_rows(lines, model.features)

    def route_rows(df: DataFrame) -> list[tuple[StoredTable, DataFrame]]:
        clustered = model.assign(usable(df, model.features)).drop("raw_line")
        quarantined = get_invalid_rows(df, model.features)
        return [
            (output.table("clustered"), clustered),
            (output.table("quarantine"), quarantined),
        ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch, fill=True):
            writes = [
                partial(table.append, df, batch_id) for table, df in route_rows(batch)
            ]
            run_concurrently(batch.sparkSession, *writes)

    for table, df in route_rows(parsed):
        table.declare(df.schema)
    return start(parsed.writeStream.foreachBatch(write_batch), output, interval)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``lab_lines`` with two styles, and count each export's rows by style or quarantine."""
    output_dir = new_run_dir(spark, "file-ingest")
    model = load_style_model(spark, data_dir, 2)
    start_file_ingest(
        stream_exports_from_table(spark, data_dir), model, output_dir
    ).awaitTermination()
    return count_ingested_rows(spark, output_dir)


def count_ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count ingested rows by ``file_id`` and ``cluster``, which is null for quarantined rows."""
    output = OutputFolder(spark, output_dir)
    ingested = output.read("clustered").unionByName(
        output.read("quarantine"), allowMissingColumns=True
    )
    return ingested.groupBy("file_id", "cluster").agg(F.count("*").alias("n"))
