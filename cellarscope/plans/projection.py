"""Principal component analysis (PCA) of stored samples and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.validity import is_finite
from cellarscope.operators.components import (
    Components,
    first_component_per_group,
    fit_components,
)
from cellarscope.operators.covariance import covariance
from cellarscope.operators.ranking import top_rows
from cellarscope.operators.revisions import deduplicate_messages
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.plans.inputs import read_valid_embeddings, read_valid_samples
from cellarscope.runtime import run_concurrently
from cellarscope.schema import GRADE, MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of every pair of measurements."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    return covariance(samples, MEASUREMENTS).pairs_table(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings for the top three principal components of the unscaled selected features."""
    components = fit_components(read_valid_samples(spark, data_dir), SELECTED_FEATURES)
    return components.loadings_table(spark, 3).drop("eigenvalue")


def scaled_pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadings for the top three components of all measurements, scaled to remove units."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    raw_covariance, scaler = run_concurrently(
        spark,
        lambda: covariance(samples, MEASUREMENTS),
        lambda: fit_robust_scaler(samples, MEASUREMENTS),
    )
    return (
        Components.of(raw_covariance.scaled_by(scaler))
        .loadings_table(spark, 3)
        .drop("eigenvalue")
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit PCA on all measurements and return the variance explained by each component."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    return fit_components(samples, MEASUREMENTS).variance_table(spark)


def project_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project messages onto the stored samples' components. Invalid messages get null scores."""
    components = fit_components(read_valid_samples(spark, data_dir), SELECTED_FEATURES)
    is_valid = is_finite(*SELECTED_FEATURES)
    scores = [
        F.when(is_valid, score).alias(name)
        for name, score in components.scores(3).items()
    ]
    arrivals = read_table(spark, data_dir, "lab_arrivals")
    return deduplicate_messages(
        arrivals.select("message_id", "sample_id", GRADE, *scores)
    )


def pca_residual_outliers(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the samples with the largest reconstruction error under three-component PCA."""
    samples = read_valid_samples(spark, data_dir)
    components = fit_components(samples, SELECTED_FEATURES)
    residuals = samples.filter(F.lit(components.exist)).select(
        "sample_id", GRADE, components.residual(3).alias("residual")
    )
    outliers = top_rows(residuals, [F.desc("residual"), "sample_id"], count)
    return outliers.select("rank_no", *residuals.columns)


def winery_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winery's first principal component and its explained variance ratio."""
    samples = read_valid_samples(spark, data_dir)
    return first_component_per_group(samples, SELECTED_FEATURES, "winery_id")


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid embedding onto the top three principal components, keeping its label."""
    embeddings = read_valid_embeddings(spark, data_dir)
    return (
        fit_components(embeddings, "embedding").project(embeddings, 3).drop("embedding")
    )
