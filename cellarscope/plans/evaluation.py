"""Evaluate clustering quality and the agreement between clusters and grades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.geometry import argmin_label
from cellarscope.functions.grades import (
    BAND_SCHEMES,
    LAST_BAND,
    confusion_counts,
    grade_band,
    grade_class_counts,
)
from cellarscope.operators.agreement import adjusted_rand_index, joint_counts, purity
from cellarscope.operators.euclidean_silhouette import estimate_silhouettes
from cellarscope.operators.features import usable
from cellarscope.operators.histogram import histogram_2d
from cellarscope.operators.kmeans import fit_kmeans
from cellarscope.operators.revisions import get_latest_messages
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.operators.silhouette import (
    label_silhouettes,
    mean_silhouettes,
    with_silhouettes,
    with_silhouettes_per_group,
)
from cellarscope.plans.inputs import (
    assign_samples_to_styles,
    load_style_model,
    read_valid_samples,
)
from cellarscope.runtime import run_concurrently, create_local_df
from cellarscope.schema import GRADE, SELECTED_FEATURES, build_ddl
from cellarscope.sources.catalog import read_table

_GRADED_FEATURES = (*SELECTED_FEATURES, GRADE)


def build_grade_cluster_histogram(
    clustered_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Build a 10 by 10 histogram of finite grades by cluster, optionally weighted by ``weight``."""
    histogram = histogram_2d(
        usable(clustered_df, [GRADE]), GRADE, "cluster", weight=weight
    )
    return histogram.toDF("grade_bin", "cluster_bin", "grade_from", "cluster_from", "n")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette of two clusters of scaled features, in scaled and raw units."""
    samples = read_valid_samples(spark, data_dir)
    scaler = fit_robust_scaler(samples, SELECTED_FEATURES)
    clustered_df = (
        load_style_model(spark, data_dir, 2).scaled_by(scaler).assign(samples)
    )
    scaled_cols = {
        f"_scaled_{index}": F.expr(sql) for index, sql in enumerate(scaler.formulas())
    }
    scores = mean_silhouettes(
        clustered_df.withColumns(scaled_cols), [list(scaled_cols), SELECTED_FEATURES]
    )
    schema = "n bigint, silhouette_scaled double, silhouette_raw double"
    return create_local_df(spark, [(scaler.n, *scores)], schema)


def sample_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sample's silhouette among the style clusters, and its next-best style."""
    scored_df = with_silhouettes(
        assign_samples_to_styles(spark, data_dir), SELECTED_FEATURES
    )
    return scored_df.select("sample_id", "cluster", "neighbor_cluster", "silhouette")


def band_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean silhouette per scheme and band, to check whether grades form clusters."""
    samples = read_valid_samples(spark, data_dir, _GRADED_FEATURES)
    labels = [grade_band(scheme) for scheme in BAND_SCHEMES]
    scores = label_silhouettes(samples, SELECTED_FEATURES, labels, k=LAST_BAND + 1)
    rows = [
        (scheme, *band) for scheme, bands in zip(BAND_SCHEMES, scores) for band in bands
    ]
    return create_local_df(spark, rows, "k int, band int, n bigint, silhouette double")


def euclidean_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Euclidean silhouette of the first two styles' clusters to within 0.02."""
    clustered_df = assign_samples_to_styles(spark, data_dir, 2)
    return estimate_silhouettes(clustered_df, SELECTED_FEATURES, "sample_id")


def grade_cluster_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10 by 10 histogram of sample grades against the first two styles' clusters."""
    return build_grade_cluster_histogram(assign_samples_to_styles(spark, data_dir, 2))


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of low and high grades against the first two styles' clusters."""
    return assign_samples_to_styles(spark, data_dir, 2).agg(*confusion_counts())


def band_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the first k styles and the k grade bands, for k from 2 to 7."""
    model = load_style_model(spark, data_dir, max(BAND_SCHEMES))
    samples, distance_cols = model.with_distances(
        read_valid_samples(spark, data_dir, _GRADED_FEATURES)
    )
    label_pairs = [
        (argmin_label(dict(enumerate(distance_cols[:k]))), grade_band(k))
        for k in BAND_SCHEMES
    ]
    rows = [
        (
            k,
            counts.sum(),
            purity(counts),
            adjusted_rand_index(counts) if counts.sum() > 1 else None,
        )
        for k, counts in zip(BAND_SCHEMES, joint_counts(samples, label_pairs))
    ]
    return create_local_df(
        spark, rows, "k int, n bigint, purity double, adjusted_rand double"
    )


def winery_cluster_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each winery's silhouette and confusion counts for the first two styles' clusters."""
    clustered_df = assign_samples_to_styles(spark, data_dir, 2)
    scored_df = with_silhouettes_per_group(
        clustered_df, SELECTED_FEATURES, "winery_id", k=2
    )
    return scored_df.groupBy("winery_id").agg(
        F.count("*").alias("n"),
        F.avg("silhouette").alias("silhouette"),
        *confusion_counts(),
    )


def cluster_grade_predictor(
    spark: SparkSession, data_dir: str, k: int = 7
) -> DataFrame:
    """Label each fitted cluster low or high by majority vote, and evaluate on unseen samples.

    The test set is the latest message for each sample in the feed that is not already stored.
    """
    stored_df = read_table(spark, data_dir, "lab_samples")
    arrivals = read_table(spark, data_dir, "lab_arrivals")
    messages = arrivals.select("sample_id", "revision", "message_id", *_GRADED_FEATURES)
    unseen_df = get_latest_messages(messages).join(stored_df, "sample_id", "left_anti")
    train_df = usable(stored_df, _GRADED_FEATURES)
    test_df = usable(unseen_df, _GRADED_FEATURES)
    fit = fit_kmeans(train_df, SELECTED_FEATURES, KMeansSpec(k))

    def count_classes(samples: DataFrame) -> dict[int, list[int]]:
        counts_df = (
            fit.model.assign(samples).groupBy("cluster").agg(*grade_class_counts())
        )
        return {cluster: counts for cluster, *counts in counts_df.collect()}

    train_counts, test_counts = run_concurrently(
        spark, lambda: count_classes(train_df), lambda: count_classes(test_df)
    )
    n_test_total = sum(n for n, _, _ in test_counts.values())
    rows = []
    for cluster, (_, n_low, n_high) in sorted(train_counts.items()):
        n_test, n_test_low, n_test_high = test_counts.get(cluster, (0, 0, 0))
        prediction, n_correct = (
            ("low", n_test_low) if n_low > n_high else ("high", n_test_high)
        )
        metrics = n_low, n_high, prediction, n_test, n_correct, fit.n, n_test_total
        rows.append((cluster, *fit.model.centers[cluster], *metrics))
    schema = (
        f"cluster int, {build_ddl(SELECTED_FEATURES, 'double')}, n_low bigint, n_high bigint,"
        " side string, n_test bigint, n_correct bigint, n_total bigint, n_test_total bigint"
    )
    return create_local_df(spark, rows, schema)
