"""Streaming sample counts per grade, updated as re-tests change a sample's grade.

The state store holds the latest message per sample, keyed by sample ID. Each micro-batch emits the
latest record for every sample it touched. That record adds 1 to its grade and subtracts 1 from the
grade of the record it supersedes, and these deltas are applied to the published counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.operators.joins import semi_join
from cellarscope.operators.revisions import RECENCY_COLUMNS, get_latest_messages
from cellarscope.schema import GRADE
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.runner import run_streaming_job, start


def start_grade_counts(
    messages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``grade_counts``, counting each sample once under the grade of its latest message.

    The ``winners`` table stores the latest records emitted by each batch. Superseded records are
    found by scanning it, which needs no shuffle unless the batch is very large.
    """
    output = OutputFolder(messages.sparkSession, output_dir)
    counts_table = output.table("grade_counts")
    history_table = output.table("winners")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = history_table.append(batch_df, batch_id)
        deltas_df = updates_df.select(GRADE, F.lit(1).alias("n"))
        if counts_table.exists(before_batch=batch_id):
            previous_df = semi_join(
                history_table.read(before_batch=batch_id), updates_df, "sample_id"
            )
            retractions_df = get_latest_messages(previous_df).select(
                GRADE, F.lit(-1).alias("n")
            )
            deltas_df = deltas_df.union(retractions_df).union(
                counts_table.read(before_batch=batch_id)
            )
        totals_df = deltas_df.groupBy(GRADE).agg(F.sum("n").alias("n"))
        counts_table.replace(totals_df.filter("n > 0"), batch_id=batch_id)

    latest_df = get_latest_messages(
        messages.select("sample_id", *RECENCY_COLUMNS, GRADE)
    )
    return start(
        latest_df.writeStream.outputMode("update").foreachBatch(update_counts),
        output,
        interval,
    )


def stream_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's sample count per grade after applying all re-tests."""
    return run_streaming_job(spark, data_dir, "grade_counts", start_grade_counts)
