"""Fit K-means on the stored samples and on embeddings, and assign rows to centers."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.geometry import array_to_columns
from cellarscope.functions.grades import grade_class_counts
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import point_blocks
from cellarscope.operators.components import fit_components
from cellarscope.operators.grouped_kmeans import assign_per_group, fit_kmeans_per_group
from cellarscope.operators.joins import join_null_safe
from cellarscope.operators.kmeans import (
    UNTIL_CONVERGED,
    StoppingCriteria,
    fit_kmeans,
    measure,
    refine,
)
from cellarscope.operators.mllib import fit_mllib_kmeans
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.plans.inputs import (
    load_style_model,
    read_styles,
    build_style_model,
    read_valid_embeddings,
    read_valid_samples,
)
from cellarscope.runtime import new_run_dir, create_local_df
from cellarscope.schema import GRADE, MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import OutputFolder

_TRACE_SCHEMA = "round_no int, cluster int, n bigint, cost double, shift double"


def run_resumable_kmeans(
    samples: DataFrame,
    start: ClusterModel,
    output_dir: str,
    stopping: StoppingCriteria = UNTIL_CONVERGED,
) -> DataFrame:
    """Run K-means from ``start`` until the stopping criteria are met, and return the trace.

    Every completed iteration is saved to the ``iterations`` journal with its centers. A run with
    the same output directory resumes after the last one. The trace has, per iteration and cluster,
    the row count, the cost before the center update, and the distance the center moved.
    """
    journal = OutputFolder(samples.sparkSession, output_dir).journal("iterations")
    history = list(journal.newest_first())[::-1]
    if history and history[0]["start"] != start.centers.tolist():
        raise ValueError(f"{output_dir} holds a run from other starting centres")

    def should_stop() -> bool:
        converged = bool(history) and max(history[-1]["shifts"]) <= stopping.max_shift
        return converged or len(history) >= stopping.max_iterations

    with point_blocks(samples, start.features) as blocks:
        while not should_stop():
            model = (
                start.with_centers(np.array(history[-1]["centers"]))
                if history
                else start
            )
            (step,) = measure(blocks, [model])
            entry = {
                "start": model.centers.tolist(),
                "centers": step.means.tolist(),
                "sizes": step.sizes.tolist(),
                "costs": step.costs.tolist(),
                "shifts": step.shifts.tolist(),
            }
            journal.add(entry)
            history.append(entry)

    trace = [
        (iteration, cluster, *metrics)
        for iteration, entry in enumerate(history, start=1)
        for cluster, metrics in enumerate(
            zip(entry["sizes"], entry["costs"], entry["shifts"])
        )
    ]
    return create_local_df(samples.sparkSession, trace, _TRACE_SCHEMA)


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters on the raw selected features and return their centers, sizes and costs."""
    fit = fit_kmeans(
        read_valid_samples(spark, data_dir),
        SELECTED_FEATURES,
        KMeansSpec(),
        UNTIL_CONVERGED,
    )
    return fit.centers_table(spark)


def mllib_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`kmeans_centers` but fitted by MLlib, for comparison with MLlib models."""
    samples = read_valid_samples(spark, data_dir)
    return fit_mllib_kmeans(samples, SELECTED_FEATURES, KMeansSpec()).centers_table(
        spark
    )


def kmeans_scaled_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign valid samples to seven clusters fitted on all eleven scaled measurements."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    spec = KMeansSpec(k=7, scaler=fit_robust_scaler(samples, MEASUREMENTS))
    model = fit_kmeans(samples, MEASUREMENTS, spec).model
    return model.assign(samples).select("sample_id", GRADE, "cluster", "sq_distance")


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit K-means with the style profiles as initial centers. The result is deterministic."""
    with point_blocks(read_valid_samples(spark, data_dir), SELECTED_FEATURES) as blocks:
        (fit,) = refine(blocks, [load_style_model(spark, data_dir)])
    return (
        fit.centers_table(spark)
        .drop("n_total")
        .withColumn("rounds", F.lit(fit.iterations))
    )


def kmeans_resumable_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace K-means convergence on the scaled features, starting from the first two styles."""
    samples = read_valid_samples(spark, data_dir)
    initial_model = load_style_model(spark, data_dir, 2).scaled_by(
        fit_robust_scaler(samples, SELECTED_FEATURES)
    )
    return run_resumable_kmeans(samples, initial_model, new_run_dir(spark, "kmeans"))


def assign_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's nearest style over all eleven measurements; null if any is not finite."""
    styles = read_styles(spark, data_dir)
    scored_df = build_style_model(styles, MEASUREMENTS).score(
        read_table(spark, data_dir, "lab_samples")
    )
    center_ids = F.lit([style.center_id for style in styles]).cast("array<bigint>")
    center_id = center_ids[F.col("cluster")].alias("center_id")
    return scored_df.select("sample_id", "cluster", center_id, "sq_distance")


def winery_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters per winery and return their centers with low and high grade counts."""
    samples = read_valid_samples(spark, data_dir)
    models = fit_kmeans_per_group(samples, SELECTED_FEATURES, "winery_id", k=2)
    clustered_df = assign_per_group(samples, SELECTED_FEATURES, models, k=2)
    counts_df = clustered_df.groupBy("winery_id", "cluster").agg(*grade_class_counts())
    center_cols = array_to_columns("centers[cluster]", SELECTED_FEATURES)
    return join_null_safe(counts_df, models.frame, ["winery_id"]).select(
        "winery_id", "cluster", *center_cols, "n", "n_low", "n_high", "n_total"
    )


def kmeans_on_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid samples onto three principal components and assign them to two clusters."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    projected_df = fit_components(samples, MEASUREMENTS).project(samples, 3)
    component_cols = ("pc1", "pc2", "pc3")
    model = fit_kmeans(projected_df, component_cols, KMeansSpec()).model
    return model.assign(projected_df).select(
        "sample_id", GRADE, *component_cols, "cluster"
    )


def embedding_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of ten clusters, keeping its ground-truth label."""
    embeddings = read_valid_embeddings(spark, data_dir)
    model = fit_kmeans(embeddings, "embedding", KMeansSpec(k=10)).model
    return model.assign(embeddings).select("vec_id", "label", "cluster", "sq_distance")
