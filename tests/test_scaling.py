"""Tests for quartile computation and feature scaling."""

import numpy as np
import pandas as pd
import pytest

from cellarscope.operators.quantiles import approximate_quartiles, exact_quartiles
from cellarscope.operators.scaling import fit_robust_scaler, subtract_means
from cellarscope.plans import preparation, views
from cellarscope.schema import SELECTED_FEATURES
from tests.support import brute_force
from tests.support.checks import assert_quartiles, assert_rows_equal
from tests.support.lab import to_feature_matrix

FEATURES = ["with outlier", "no.range"]
ROWS = list(zip([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 100.0], [1.0] * 7 + [9.0]))


@pytest.mark.parametrize("quartiles", [exact_quartiles, approximate_quartiles])
def test_quartiles_are_not_interpolated(spark, quartiles):
    df = spark.createDataFrame(ROWS, FEATURES)
    expected = [(FEATURES[0], 8, 2, 4, 6, 4), (FEATURES[1], 8, 1, 1, 1, 0)]
    assert_rows_equal(quartiles(df, FEATURES), expected)
    assert_rows_equal(quartiles(df.where("rand() < 0"), FEATURES), [])


@pytest.mark.parametrize("exact", [True, False])
def test_scaler_keeps_outliers_and_maps_zero_iqr_feature_to_zero(spark, exact):
    df = spark.createDataFrame(ROWS, FEATURES)
    scaler = fit_robust_scaler(df, FEATURES, exact)
    expected = [(value / 4, 0) for value, _ in ROWS]
    assert_rows_equal(scaler.transform(df), expected)
    np.testing.assert_array_equal(scaler.scale(np.array(ROWS)), expected)


def test_mean_centering_does_not_rescale(spark):
    centered_df = subtract_means(spark.createDataFrame(ROWS, FEATURES), FEATURES)
    assert_rows_equal(centered_df, [(x - 16, y - 2) for x, y in ROWS])


@pytest.mark.parametrize("rows", [1, 2, 3, 801, 4001])
def test_exact_quartiles_across_signs_and_magnitudes(spark, rows):
    rng = np.random.default_rng(rows)
    pdf = pd.DataFrame(
        {
            "vast": rng.choice([-1, 1], rows) * 10.0 ** rng.uniform(-320, 300, rows),
            "narrow": 1 + rng.random(rows) * 1e-9,
            "zeros": rng.choice([-5e-324, -0.0, 0.0, 5e-324], rows),
            "negative": -rng.integers(1, 9, rows).astype(float),
        }
    )
    expected = []
    for name, column in pdf.items():
        q1, median, q3 = (
            brute_force.quantile(column, level) for level in (0.25, 0.5, 0.75)
        )
        expected.append((name, rows, q1, median, q3, q3 - q1))
    df = spark.createDataFrame(pdf)
    assert sorted(exact_quartiles(df, list(pdf)).collect()) == sorted(expected)
    assert fit_robust_scaler(df, list(pdf)).ranges == tuple(row[-1] for row in expected)


def test_approximate_quartiles_meet_rank_error_bound_at_high_cardinality(spark):
    df = spark.range(0, 600_000, 1, 7).selectExpr(
        "id AS rising", "exp(randn(1)) AS tail"
    )
    result = approximate_quartiles(df, df.columns).toPandas()
    assert_quartiles(result, df.toArrow().to_pandas(), df.columns)


def test_approximate_robust_stats_on_samples(spark, lab):
    result = preparation.robust_stats_approx(spark, lab.path).toPandas()
    assert_quartiles(result, lab.samples(), SELECTED_FEATURES)
    assert (result.iqr == result.q3 - result.q1).all()


def test_approximate_quartiles_per_cluster(spark, lab):
    result = views.cluster_feature_quartiles(spark, lab.path).toPandas()
    samples = lab.samples()
    labels, _ = brute_force.assign(to_feature_matrix(samples), lab.styles())
    assert set(result.cluster) == set(labels)
    for cluster, quartiles in result.groupby("cluster"):
        assert_quartiles(quartiles, samples[labels == cluster], SELECTED_FEATURES)
