"""Export results, persist models, and incrementally update stored samples and assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.geometry import array_to_columns
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.features import usable, with_vectors
from cellarscope.operators.joins import anti_join
from cellarscope.operators.kmeans import fit_kmeans
from cellarscope.operators.revisions import (
    RECENCY_COLUMNS,
    deduplicate_messages,
    merge_latest_messages,
)
from cellarscope.operators.scaling import RobustScaler, fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.plans.inputs import (
    assign_samples_to_styles,
    load_style_model,
    read_valid_samples,
)
from cellarscope.runtime import new_run_dir, create_local_df
from cellarscope.schema import FIELDS, GRADE, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import ExportedTable, OutputFolder

_APPLIED_SCHEMA = "sample_id bigint, revision int, message_id bigint, cluster int"


def export_clusters(
    clustered: DataFrame, scaler: RobustScaler, output_dir: str
) -> ExportedTable:
    """Overwrite the ``clustered`` table, partitioned by cluster, and return its path and rows.

    The output has all input columns plus the ``features`` and ``scaled_features`` vectors.
    """
    output = OutputFolder(clustered.sparkSession, output_dir)
    return output.hand_over(
        "clustered", with_vectors(clustered, scaler), partition_by=["cluster"]
    )


def save_model(spark: SparkSession, model: ClusterModel, model_dir: str) -> None:
    """Save the model's features, scaling ranges and centers as a new version in ``model_dir``."""
    OutputFolder(spark, model_dir).journal("model").add(model.to_dict())


def load_model(spark: SparkSession, model_dir: str) -> ClusterModel:
    """Load the latest model version from ``model_dir``."""
    model_dict = OutputFolder(spark, model_dir).journal("model").latest()
    if model_dict is None:
        raise FileNotFoundError(f"No model has been saved to {model_dir}")
    return ClusterModel.from_dict(model_dict)


def init_samples_table(samples: DataFrame, store_dir: str) -> None:
    """Initialize the ``samples`` table with revision 0 and a null ``message_id`` on every row."""
    version_columns = {"revision": F.lit(0), "message_id": F.lit(None).cast("bigint")}
    table = OutputFolder(samples.sparkSession, store_dir).table("samples")
    table.replace(samples.withColumns(version_columns))


def merge_samples(messages: DataFrame, store_dir: str) -> DataFrame:
    """Upsert new samples and re-tests into the ``samples`` table and return the updated table.

    Each row records its source message and is replaced only by a newer one, so the merge is
    idempotent and independent of message batching and order.
    """
    table = OutputFolder(messages.sparkSession, store_dir).table("samples")
    existing = table.read()
    applied = existing.filter(F.col("message_id").isNotNull())
    updates = merge_latest_messages(messages.select(*existing.columns), applied)
    return table.replace(anti_join(existing, updates, "sample_id").unionByName(updates))


def init_assignments_table(
    samples: DataFrame, model: ClusterModel, store_dir: str
) -> None:
    """Initialize the ``assignments`` table with the cluster of every valid sample."""
    spark = samples.sparkSession
    assignments = model.assign(usable(samples, model.features)).select(
        "sample_id", "cluster"
    )
    empty_messages = create_local_df(spark, [], _APPLIED_SCHEMA)
    output = OutputFolder(spark, store_dir)
    output.write_all({"assignments": assignments, "applied_messages": empty_messages})


def update_assignments(
    messages: DataFrame, model: ClusterModel, store_dir: str
) -> DataFrame:
    """Apply messages to ``assignments`` as inserts, updates and deletes, and return the changes.

    Only the incoming messages are scored. The ``applied_messages`` table tracks the latest message
    per sample, so a late-arriving older message cannot override it, even after a delete.
    """
    output = OutputFolder(messages.sparkSession, store_dir)
    applied = output.read("applied_messages")
    assignments = output.read("assignments")
    scored = model.score(messages).select("sample_id", *RECENCY_COLUMNS, "cluster")
    updates = merge_latest_messages(scored, applied)
    new_assignments = updates.select("sample_id", "cluster").dropna()
    output.write(
        "applied_messages", anti_join(applied, updates, "sample_id").union(updates)
    )
    output.write(
        "assignments",
        anti_join(assignments, updates, "sample_id").union(new_assignments),
    )

    old_cluster = F.col("old_cluster")
    new_cluster = F.col("new_cluster")
    change_kind = (
        F.when(old_cluster.isNull() & new_cluster.isNull(), "skipped")
        .when(old_cluster.isNull(), "inserted")
        .when(new_cluster.isNull(), "deleted")
        .when(old_cluster != new_cluster, "moved")
        .otherwise("kept")
    )
    return (
        updates.withColumnRenamed("cluster", "new_cluster")
        .join(
            assignments.withColumnRenamed("cluster", "old_cluster"), "sample_id", "left"
        )
        .select("sample_id", old_cluster, new_cluster, change_kind.alias("change_kind"))
    )


def export_clustered_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples assigned to the nearer of the first two styles and return scaled features."""
    scaler = fit_robust_scaler(read_valid_samples(spark, data_dir), SELECTED_FEATURES)
    clustered = assign_samples_to_styles(spark, data_dir, 2).drop("sq_distance")
    export = export_clusters(clustered, scaler, new_run_dir(spark, "export"))
    scaled_columns = array_to_columns("scaled_features", SELECTED_FEATURES)
    return export.rows.select(
        "sample_id", "winery_id", GRADE, "cluster", *scaled_columns
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a k=2 model on scaled features, save and reload it, then score samples and arrivals."""
    training = read_valid_samples(spark, data_dir)
    spec = KMeansSpec(scaler=fit_robust_scaler(training, SELECTED_FEATURES))
    model_dir = new_run_dir(spark, "model")
    save_model(spark, fit_kmeans(training, SELECTED_FEATURES, spec).model, model_dir)

    model = load_model(spark, model_dir)
    samples = model.score(read_table(spark, data_dir, "lab_samples"))
    arrivals = deduplicate_messages(
        model.score(read_table(spark, data_dir, "lab_arrivals"))
    )
    scored = samples.selectExpr(
        "'samples' AS origin", "sample_id AS row_id", "cluster"
    ).union(arrivals.selectExpr("'arrivals'", "message_id", "cluster"))
    return scored.selectExpr(
        "origin", "row_id", "cluster IS NOT NULL AS usable", "cluster"
    )


def upsert_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all of ``lab_arrivals`` into a stored copy of the samples and return the result."""
    store_dir = new_run_dir(spark, "samples")
    init_samples_table(read_table(spark, data_dir, "lab_samples"), store_dir)
    merged = merge_samples(read_table(spark, data_dir, "lab_arrivals"), store_dir)
    return merged.select("sample_id", "revision", "winery_id", "tested_at", *FIELDS)


def refresh_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to the first two styles, apply the arrivals, and return per-sample changes."""
    model = load_style_model(spark, data_dir, 2)
    store_dir = new_run_dir(spark, "assignments")
    init_assignments_table(read_table(spark, data_dir, "lab_samples"), model, store_dir)
    return update_assignments(
        read_table(spark, data_dir, "lab_arrivals"), model, store_dir
    )
