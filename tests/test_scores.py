"""Tests for silhouettes, agreement metrics, histograms and covariance on small synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import PCA
from pyspark.sql import functions as F

from cellarscope.operators.agreement import adjusted_rand_index, purity
from cellarscope.operators.components import fit_components
from cellarscope.operators.covariance import covariance
from cellarscope.operators.euclidean_silhouette import estimate_silhouettes
from cellarscope.operators.histogram import density_grid, histogram_2d
from cellarscope.operators.mllib import with_ml_vector
from cellarscope.operators.silhouette import label_silhouettes, mean_silhouette
from tests.support import brute_force
from tests.support.checks import assert_rows_equal, close_to

XY = ["x", "y"]


def clustered(spark, values, labels):
    pdf = pd.DataFrame(values, columns=XY, dtype=float)
    return spark.createDataFrame(pdf.assign(cluster=labels, id=pdf.index))


@pytest.mark.parametrize(
    "values, labels, expected",
    [
        ([(0, 0), (0, 2), (10, 0), (10, 2)], [0, 0, 1, 1], 98 / 102),
        ([(0, 0), (2, 0), (10, 0)], [0, 0, 2], (0.96 + 0.9375) / 3),
        ([(1.25, 1.25)] * 98, [0, 1] * 49, 0),
        ([(0, 0), (2, 0)], [1, 1], None),
    ],
    ids=["two pairs", "a row alone", "equal rows", "one cluster"],
)
def test_silhouettes_match_known_values(spark, values, labels, expected):
    df = clustered(spark, values, labels)
    (cluster_scores,) = label_silhouettes(df, XY, [F.col("cluster")], k=3)
    if expected is None:
        assert mean_silhouette(df, XY) is None
        assert cluster_scores == [(1, 2, None)]
    else:
        assert mean_silhouette(df, XY) == close_to(expected)
        assert sum(n * mean for _, n, mean in cluster_scores) / len(labels) == close_to(
            expected
        )


def test_silhouette_and_components_match_mllib(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 2)) @ [[3, 1], [0, 1]]
    df = clustered(spark, values, np.digitize(values[:, 0], [-1, 2]))
    vectors_df = with_ml_vector(df, XY)
    mllib_silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(vectors_df)
    assert mean_silhouette(df, XY) == close_to(mllib_silhouette)
    mllib_components = PCA(k=2, inputCol="features").fit(vectors_df).pc.toArray()
    assert np.abs(fit_components(df, XY).vectors @ mllib_components) == close_to(
        np.eye(2)
    )


@pytest.mark.parametrize("shape", ["heavy tails", "tiny cluster", "mostly copies"])
def test_euclidean_silhouette_estimate_on_edge_case_distributions(spark, shape):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(20_000, 2))
    if shape == "heavy tails":
        values *= rng.pareto(1.2, size=(len(values), 1))
    if shape == "mostly copies":
        values[1000:] = rng.choice([-0.1, 0.1], size=(19_000, 1))
    labels = (values[:, 0] > (3.5 if shape == "tiny cluster" else 0)).astype(int)
    exact_scores = brute_force.silhouettes(values, labels, squared=False)
    expected = [
        (c, np.sum(labels == c), exact_scores[labels == c].mean()) for c in (0, 1)
    ]
    assert_rows_equal(
        estimate_silhouettes(clustered(spark, values, labels), XY, "id"), expected, 0.02
    )


def test_agreement_metrics_on_known_contingency_tables():
    assert adjusted_rand_index(np.array([[0, 5], [7, 0]])) == 1
    assert adjusted_rand_index(np.array([[9]])) == 1
    assert adjusted_rand_index(np.array([[1, 1], [1, 1]])) == -0.5
    assert adjusted_rand_index(np.array([[3, 1], [1, 3]]) * 10**15) == close_to(0.25)
    assert purity(np.array([[3, 1], [2, 2]])) == 5 / 8
    assert purity(np.array([[1]])) is None


@pytest.mark.parametrize(
    "values",
    [
        [(i / 10, i % 2) for i in range(11)],
        [(5, 1)] * 3,
        [(q, q % 7) for q in range(3, 10)],
    ],
    ids=["values on edges", "constant axes", "grades"],
)
def test_histogram_matches_numpy(spark, values):
    counts, x_edges, y_edges = np.histogram2d(*np.transpose(values))
    expected = [
        (i, j, x_edges[i], y_edges[j], n) for (i, j), n in np.ndenumerate(counts)
    ]
    assert_rows_equal(
        histogram_2d(clustered(spark, values, 0), *XY), expected, tolerance=0
    )


def test_density_grid_maps_constant_axis_to_middle_bin(spark):
    grid_df = density_grid(clustered(spark, [(0, 7), (0.5, 7), (1, 7)], 0), *XY)
    assert_rows_equal(grid_df, [(0, 50, 1), (50, 50, 1), (99, 50, 1)])


@pytest.mark.parametrize("features", [["x", "y", "flat"], "vector"])
def test_covariance_is_numerically_stable_with_large_mean(spark, features):
    values = 1e9 + np.random.default_rng(8).normal(size=(500, 2)) * 1e-3
    df = clustered(spark, values, 0).withColumn("flat", F.lit(0.1))
    matrix = covariance(df.withColumn("vector", F.array(*XY, "flat")), features).matrix
    assert matrix[:2, :2] == close_to(np.cov((values - 1e9).T), 1e-18)
    assert not matrix[2].any()


def test_pca_scores_are_uncentered_with_expected_sign(spark):
    df = clustered(spark, [(3, 4), (6, 8), (9, 12)], 0)
    components = fit_components(df, XY)
    assert_rows_equal(components.project(df, 1).select("pc1"), [(5,), (10,), (15,)])
    with pytest.raises(ValueError, match="only 2 components"):
        components.scores(3)
