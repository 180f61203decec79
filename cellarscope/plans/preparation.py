"""Feature preprocessing for stored samples: vector assembly, scaling and centering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellarscope.operators.features import (
    assemble,
    get_invalid_rows,
    usable,
    explode_vector,
)
from cellarscope.operators.quantiles import approximate_quartiles, exact_quartiles
from cellarscope.operators.scaling import (
    fit_robust_scaler,
    robust_scale_per_group,
    subtract_means,
)
from cellarscope.plans.inputs import read_valid_samples
from cellarscope.runtime import new_run_dir
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import OutputFolder


def write_vectors(
    samples: DataFrame, features: Sequence[str], output_dir: str
) -> DataFrame:
    """Write and return ``vectors``, one per valid sample. Write invalid rows to ``quarantine``."""
    output = OutputFolder(samples.sparkSession, output_dir)
    vectors = assemble(usable(samples, features), features).select(
        "sample_id", "features"
    )
    output.write_all(
        {"vectors": vectors, "quarantine": get_invalid_rows(samples, features)}
    )
    return output.read("vectors")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each valid sample and return one row per element."""
    samples = read_table(spark, data_dir, "lab_samples")
    vectors = write_vectors(samples, SELECTED_FEATURES, new_run_dir(spark, "vectors"))
    return explode_vector(vectors, SELECTED_FEATURES)


def robust_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and interquartile range (IQR) of all eleven measurements."""
    return exact_quartiles(
        read_valid_samples(spark, data_dir, MEASUREMENTS), MEASUREMENTS
    )


def robust_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and IQR of the selected features using quantile sketches."""
    return approximate_quartiles(read_valid_samples(spark, data_dir), SELECTED_FEATURES)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each selected feature of the valid samples by its IQR."""
    samples = read_valid_samples(spark, data_dir).select(
        "sample_id", *SELECTED_FEATURES
    )
    return fit_robust_scaler(samples, SELECTED_FEATURES).transform(samples)


def mean_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the mean from each selected feature of the valid samples."""
    samples = read_valid_samples(spark, data_dir).select(
        "sample_id", *SELECTED_FEATURES
    )
    return subtract_means(samples, SELECTED_FEATURES)


def winery_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each selected feature of the valid samples by its per-winery IQR."""
    samples = read_valid_samples(spark, data_dir).select(
        "sample_id", "winery_id", *SELECTED_FEATURES
    )
    return robust_scale_per_group(samples, SELECTED_FEATURES, "winery_id")
