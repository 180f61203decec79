"""Tests for evaluation queries whose expected results cannot be expressed in SQL."""

import numpy as np
import pytest

from cellarscope.plans import evaluation
from cellarscope.schema import SELECTED_FEATURES
from tests.support import brute_force
from tests.support.checks import assert_converged, close_to
from tests.support.lab import filter_finite_rows, to_feature_matrix


def test_sample_silhouettes_match_pairwise_reference(spark, lab):
    result = (
        evaluation.sample_silhouettes(spark, lab.path)
        .toPandas()
        .sort_values("sample_id")
    )
    points = to_feature_matrix(lab.samples())
    expected = brute_force.silhouettes(
        points, brute_force.assign(points, lab.styles())[0]
    )
    assert result.silhouette.to_numpy(float) == close_to(expected)


@pytest.mark.also_on("all_equal")
def test_euclidean_estimate_approximates_pairwise_reference(spark, lab):
    result = evaluation.euclidean_silhouette_estimate(spark, lab.path).toPandas()
    points = to_feature_matrix(lab.samples())
    labels, _ = brute_force.assign(points, lab.styles(2))
    exact = brute_force.silhouettes(points, labels, squared=False)
    assert sorted(result.cluster) == sorted(set(labels))
    for row in result.itertuples():
        assert row.n == (labels == row.cluster).sum()
        assert row.silhouette == close_to(exact[labels == row.cluster].mean(), 0.01)


def test_predictor_is_evaluated_on_unseen_samples_only(spark, lab):
    result = (
        evaluation.cluster_grade_predictor(spark, lab.path)
        .toPandas()
        .sort_values("cluster")
    )
    required_columns = [*SELECTED_FEATURES, "quality"]
    train_samples = lab.samples(required_columns)
    labels, _ = assert_converged(
        to_feature_matrix(train_samples), to_feature_matrix(result), k=7, max_gain=0.02
    )

    messages = lab.messages([]).sort_values(["revision", "message_id"])
    latest_messages = messages.drop_duplicates("sample_id", keep="last")
    test_samples = filter_finite_rows(
        latest_messages[~latest_messages.sample_id.isin(lab.samples([]).sample_id)],
        required_columns,
    )
    for row in result.itertuples():
        test_labels, _ = brute_force.assign(
            to_feature_matrix(test_samples), to_feature_matrix(result)
        )
        n_low, n_high = brute_force.count_low_high_grades(
            train_samples[labels == row.cluster]
        )
        n_test_low, n_test_high = brute_force.count_low_high_grades(
            test_samples[test_labels == row.cluster]
        )
        expected_outcome = (
            ("low", n_test_low) if n_low > n_high else ("high", n_test_high)
        )
        assert (row.n_low, row.n_high, row.side, row.n_correct) == (
            n_low,
            n_high,
            *expected_outcome,
        )
        assert row.n_test == np.sum(test_labels == row.cluster)
        assert (row.n_total, row.n_test_total) == (
            len(train_samples),
            len(test_samples),
        )
