"""Online k-means that updates cluster centers monthly without reprocessing earlier messages.

Each message is assigned using the centers from before its ``sent_at`` month. A center is the mean
of all messages ever assigned to it, so the only state is a count and a sum per month and cluster,
and results are independent of batch boundaries. A late message that arrives after a later month
has started still counts toward its own month; existing assignments are never recomputed.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellarscope.functions.periods import month_start
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import pack_blocks
from cellarscope.operators.features import usable
from cellarscope.operators.kmeans import measure
from cellarscope.plans.inputs import load_style_model
from cellarscope.runtime import new_run_dir, create_local_df
from cellarscope.schema import build_ddl
from cellarscope.sources.catalog import stream_table
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.monthly import MONTH_COLUMN, MonthlyJob, get_distinct_months

# Maps each month (ISO date string) to one [message count, *feature sums] row per cluster.
_MonthlyTotals = dict[str, list[list[float]]]


def start_online_kmeans(
    messages: DataFrame,
    initial_model: ClusterModel,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``centers``: the message count and updated center per month and cluster."""
    return _build_job(messages, initial_model, output_dir).start(interval)


def replay_online_kmeans(
    messages: DataFrame, initial_model: ClusterModel, output_dir: str
) -> DataFrame:
    """Replay an unordered backlog month by month and return the ``centers`` table."""
    job = _build_job(messages, initial_model, output_dir)
    job.replay()
    return job.output.read("centers")


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly history of two centers initialized from the first two styles."""
    feed_df = stream_table(spark, data_dir, "lab_arrivals")
    initial_model = load_style_model(spark, data_dir, 2)
    return replay_online_kmeans(feed_df, initial_model, new_run_dir(spark, "centers"))


def _build_job(
    messages: DataFrame, initial_model: ClusterModel, output_dir: str
) -> MonthlyJob:
    output = OutputFolder(messages.sparkSession, output_dir)
    journal = output.journal("totals")

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        saved_state = journal.latest(before_batch=batch_id)
        totals = _accumulate_batch(
            saved_state["totals"] if saved_state else {}, batch_df, initial_model
        )
        journal.add({"batch_id": batch_id, "totals": totals})
        output.table("centers").replace(
            _build_center_history(output.spark, totals, initial_model),
            batch_id=batch_id,
        )

    valid_df = usable(messages, initial_model.features).select(
        "message_id",
        month_start("sent_at").alias(MONTH_COLUMN),
        *initial_model.features,
    )
    return MonthlyJob(valid_df, update_centers, output)


def _accumulate_batch(
    previous_totals: _MonthlyTotals, batch_df: DataFrame, initial_model: ClusterModel
) -> _MonthlyTotals:
    totals = dict(previous_totals)
    for month in map(str, get_distinct_months(batch_df)):
        totals_before_month = [
            sums for other_month, sums in totals.items() if other_month < month
        ]
        blocks = pack_blocks(
            batch_df.filter(f"{MONTH_COLUMN} = DATE '{month}'"), initial_model.features
        )
        (clustering,) = measure(
            blocks, [_build_model_from_totals(totals_before_month, initial_model)]
        )
        batch_totals = np.column_stack(
            [clustering.sizes, clustering.means * clustering.sizes[:, None]]
        )
        totals[month] = (batch_totals + totals.get(month, 0)).tolist()
    return totals


def _build_model_from_totals(
    monthly_totals: list, initial_model: ClusterModel
) -> ClusterModel:
    if not monthly_totals:
        return initial_model
    totals = np.sum(monthly_totals, axis=0)
    sizes, sums = totals[:, :1], totals[:, 1:]
    return initial_model.with_centers(
        np.where(sizes > 0, sums / np.maximum(sizes, 1), initial_model.centers)
    )


def _build_center_history(
    spark: SparkSession, totals: _MonthlyTotals, initial_model: ClusterModel
) -> DataFrame:
    rows, totals_to_date = [], []
    for month, cluster_totals in sorted(totals.items()):
        totals_to_date.append(cluster_totals)
        for cluster, center in enumerate(
            _build_model_from_totals(totals_to_date, initial_model).centers
        ):
            rows.append(
                (
                    date.fromisoformat(month),
                    cluster,
                    int(cluster_totals[cluster][0]),
                    *center,
                )
            )
    schema = f"month_start date, cluster int, n bigint, {build_ddl(initial_model.features, 'double')}"
    return create_local_df(spark, rows, schema)
