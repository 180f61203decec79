"""Tests for the K-means queries against single-machine reference implementations."""

import numpy as np
import pytest

from cellarscope.operators.kmeans import StoppingCriteria
from cellarscope.plans import clustering
from cellarscope.plans.inputs import load_style_model, read_valid_samples
from cellarscope.schema import MEASUREMENTS
from tests.support import brute_force
from tests.support.checks import (
    assert_good_clusters,
    assert_rows_equal,
    assert_converged,
    close_to,
    quantile_split_inertia,
    mean_split_inertia,
)
from tests.support.lab import to_feature_matrix


@pytest.mark.also_on("all_equal", "no_rows")
@pytest.mark.parametrize(
    "query", [clustering.kmeans_centers, clustering.mllib_kmeans_centers]
)
def test_kmeans_converges_and_meets_mean_split_baseline(spark, lab, query):
    result = query(spark, lab.path).toPandas().sort_values("cluster")
    samples = lab.samples()
    points = to_feature_matrix(samples)
    labels, distances = assert_converged(
        points, to_feature_matrix(result), k=2, max_gain=0.005
    )
    assert list(result.n) == list(np.bincount(labels))
    assert list(result.cost) == close_to(list(np.bincount(labels, distances)))
    assert (result.n_total == len(points)).all()
    baseline_inertia = mean_split_inertia(
        points, samples.total_sulfur_dioxide.to_numpy()
    )
    assert distances.sum() <= 1.1 * baseline_inertia + 1e-9


def test_scaled_kmeans_finds_seven_clusters(spark, lab):
    result = clustering.kmeans_scaled_assignments(spark, lab.path).toPandas()
    result = result.sort_values("sample_id")
    samples = lab.samples(MEASUREMENTS)
    passthrough_columns = ["sample_id", "quality"]
    np.testing.assert_array_equal(
        result[passthrough_columns], samples[passthrough_columns]
    )
    scaled = brute_force.scale(to_feature_matrix(samples, MEASUREMENTS))
    labels = result.cluster.to_numpy()
    baseline_inertia = quantile_split_inertia(
        scaled, samples.total_sulfur_dioxide.to_numpy(), 7
    )
    assert_good_clusters(scaled, labels, 7, 0.9, baseline_inertia)
    assert result.sq_distance.sum() == pytest.approx(
        brute_force.inertia(scaled, labels), rel=0.02
    )


@pytest.mark.also_on("no_rows")
def test_warm_start_matches_reference_lloyd(spark, lab):
    points = to_feature_matrix(lab.samples())
    centers, trace = brute_force.lloyd(points, lab.styles())
    labels, distances = brute_force.assign(points, centers)
    expected = []
    for cluster, center in enumerate(centers):
        in_cluster = labels == cluster
        expected.append(
            (
                cluster,
                *center,
                in_cluster.sum(),
                distances[in_cluster].sum(),
                trace[-1][0],
            )
        )
    assert_rows_equal(clustering.kmeans_warm_start(spark, lab.path), expected)


def test_trace_matches_reference_lloyd(spark, lab):
    points = to_feature_matrix(lab.samples())
    initial_centers = brute_force.scale(lab.styles(2), brute_force.ranges(points))
    _, trace = brute_force.lloyd(brute_force.scale(points), initial_centers)
    assert_rows_equal(clustering.kmeans_resumable_trace(spark, lab.path), trace)


def test_stopped_run_resumes_from_last_checkpoint(
    spark, awkward, tmp_path, monkeypatch
):
    samples = read_valid_samples(spark, awkward.path)
    initial_model = load_style_model(spark, awkward.path, 4)
    _, trace = brute_force.lloyd(
        to_feature_matrix(awkward.samples()), awkward.styles(4)
    )
    assert trace[-1][0] > 2
    clustering.run_resumable_kmeans(
        samples, initial_model, tmp_path, StoppingCriteria(max_iterations=2)
    )

    calls, original_measure = [], clustering.measure
    monkeypatch.setattr(
        clustering, "measure", lambda *args: calls.append(1) or original_measure(*args)
    )
    for _ in range(2):
        assert_rows_equal(
            clustering.run_resumable_kmeans(samples, initial_model, tmp_path), trace
        )
    assert len(calls) == trace[-1][0] - 2

    with pytest.raises(ValueError, match="other starting centres"):
        clustering.run_resumable_kmeans(
            samples, initial_model.with_centers(initial_model.centers + 1), tmp_path
        )


def test_kmeans_converges_for_each_winery(spark, lab):
    result = (
        clustering.winery_kmeans(spark, lab.path).toPandas().fillna({"winery_id": -1})
    )
    samples = lab.samples().fillna({"winery_id": -1})
    assert set(result.winery_id) == set(samples.winery_id)
    for winery_id, rows in samples.groupby("winery_id"):
        model = result[result.winery_id == winery_id].sort_values("cluster")
        labels, _ = assert_converged(
            to_feature_matrix(rows), to_feature_matrix(model), k=2, max_gain=0.02
        )
        for actual in model.itertuples():
            members = rows[labels == actual.cluster]
            assert (actual.n, actual.n_total) == (len(members), len(rows))
            assert (actual.n_low, actual.n_high) == brute_force.count_low_high_grades(
                members
            )


@pytest.mark.needs_spread
def test_kmeans_on_principal_components(spark, lab):
    result = (
        clustering.kmeans_on_components(spark, lab.path)
        .toPandas()
        .sort_values("sample_id")
    )
    samples = lab.samples(MEASUREMENTS)
    scores = brute_force.scores(to_feature_matrix(samples, MEASUREMENTS), 3)
    assert list(result.sample_id) == list(samples.sample_id)
    assert to_feature_matrix(result, ["pc1", "pc2", "pc3"]) == close_to(scores, 1e-6)
    baseline_inertia = mean_split_inertia(scores, scores[:, 0])
    assert_good_clusters(
        scores, result.cluster.to_numpy(), 2, 0.98, 1.1 * baseline_inertia
    )


@pytest.mark.also_on("no_rows")
def test_embedding_kmeans_finds_ten_clusters(spark, lab):
    result = (
        clustering.embedding_kmeans(spark, lab.path).toPandas().sort_values("vec_id")
    )
    rows, vectors = lab.embeddings()
    assert list(result.vec_id) == list(rows.vec_id)
    assert list(result.label.fillna(-1)) == list(rows.label.fillna(-1))
    labels = result.cluster.to_numpy()
    split_values = (
        brute_force.scores(vectors, 1)[:, 0] if len(vectors) > 1 else vectors[:, 0]
    )
    assert_good_clusters(
        vectors, labels, 10, 0.9, quantile_split_inertia(vectors, split_values, 10)
    )
    assert result.sq_distance.sum() == pytest.approx(
        brute_force.inertia(vectors, labels), rel=0.02
    )
