"""Tests for k-means initialization, iteration and assignment on small synthetic datasets."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans

from cellarscope.functions import geometry
from cellarscope.operators import kmeans, mllib, seeding
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.blocks import point_blocks
from cellarscope.operators.kmeans import UNTIL_CONVERGED, fit_kmeans, fit_many, refine
from cellarscope.operators.mllib import fit_mllib_kmeans, with_ml_vector
from cellarscope.operators.scaling import RobustScaler
from cellarscope.operators.seeding import KMeansSpec
from tests.support import brute_force
from tests.support.checks import assert_rows_equal, assert_converged, close_to
from tests.support.made_up import INF, NAN

FEATURES = ["free sulfur", "p.H"]


def create_features_df(spark, values):
    return spark.createDataFrame(pd.DataFrame(values, columns=FEATURES, dtype=float))


@pytest.fixture(scope="module")
def blobs():
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0], [20, 0], [30, 30]])
    return centers[rng.integers(3, size=900)] + rng.normal(size=(900, 2))


@pytest.fixture
def mllib_inputs(monkeypatch):
    """Record the input points of each MLlib fit by partition, with a 100-row partition limit."""
    inputs = []

    class RecordingKMeans(KMeans):
        def fit(self, vectors_df):
            partitions = vectors_df.rdd.glom().collect()
            inputs.append([[list(row.features) for row in rows] for rows in partitions])
            return super().fit(vectors_df)

    monkeypatch.setattr(mllib, "KMeans", RecordingKMeans)
    monkeypatch.setattr(mllib, "MAX_PARTITION_ROWS", 100, raising=False)
    return inputs


def test_centers_match_mllib_on_well_separated_clusters(spark, blobs):
    df = create_features_df(spark, blobs)
    mllib_centers = fit_mllib_kmeans(df, FEATURES, KMeansSpec(3)).model.centers
    for num_partitions in (1, 5):
        centers = fit_kmeans(
            df.repartition(num_partitions), FEATURES, KMeansSpec(3)
        ).model.centers
        assert centers == close_to(mllib_centers[mllib_centers[:, 0].argsort()])


def test_mllib_receives_all_rows_in_bounded_sorted_partitions(
    spark, blobs, mllib_inputs
):
    values = np.vstack([blobs, np.zeros((600, 2))])
    fit = fit_mllib_kmeans(
        create_features_df(spark, values).coalesce(1), FEATURES, KMeansSpec(3)
    )
    (partitions,) = mllib_inputs
    assert max(map(len, partitions)) <= 100
    assert all(points == sorted(points) for points in partitions)
    assert sorted(point for points in partitions for point in points) == sorted(
        values.tolist()
    )
    assert_converged(values, fit.model.centers, k=3, max_gain=0)


def test_mllib_receives_small_partitions_unchanged(spark, blobs, mllib_inputs):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(blobs.tolist(), 9), FEATURES
    )
    fit = fit_mllib_kmeans(df, FEATURES, KMeansSpec(5))
    assert mllib_inputs == [blobs.reshape(9, 100, 2).tolist()]
    mllib_model = KMeans(k=5, seed=1).fit(
        with_ml_vector(df, FEATURES).select("features")
    )
    assert fit.model.centers == close_to(np.array(mllib_model.clusterCenters()))


def test_batched_fits_match_individual_fits(spark, blobs):
    scaler = RobustScaler(tuple(FEATURES), (0.5, 40.0), len(blobs))
    specs = [KMeansSpec(2), KMeansSpec(5, seed=2), KMeansSpec(4, scaler=scaler)]
    with point_blocks(create_features_df(spark, blobs), FEATURES) as blocks:
        for spec, batched_fit in zip(specs, fit_many(blocks, specs)):
            (individual_fit,) = fit_many(blocks, [spec])
            assert batched_fit.model.centers == close_to(individual_fit.model.centers)


def test_rare_points_missing_from_coreset_still_get_centers(spark, monkeypatch):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 40)
    values = np.array([[0.1, 0.1]] * 5000 + [[0.1, 0.2], [0.3, 0.1], [1e6, 0]])
    fit = fit_kmeans(create_features_df(spark, values), FEATURES, KMeansSpec(7))
    assert_converged(values, fit.model.centers, k=7, max_gain=0)
    assert sorted(fit.sizes) == [1, 1, 1, 5000]


def test_converges_on_full_dataset_after_poor_initialization(spark, monkeypatch):
    monkeypatch.setattr(seeding, "CORESET_ROWS", 40)
    values = np.random.default_rng(2).lognormal(size=(5000, 2))
    fit = fit_kmeans(create_features_df(spark, values), FEATURES, KMeansSpec(4))
    _, distances = assert_converged(values, fit.model.centers, k=4, max_gain=0.002)
    assert fit.cost == close_to(distances.sum())


def test_cost_does_not_increase_with_k_after_poor_initialization(spark, monkeypatch):
    values = np.array([[0, 0], [0, 1], [0, 2], [50, 0], [50, 1], [50, 2]])
    initial_centers = [[[25, 1]], [[0, 1], [50, 1]], [[25, 0], [25, 1], [25, 2]]]
    models = [
        ClusterModel(FEATURES, np.array(centers, dtype=float))
        for centers in initial_centers
    ]
    monkeypatch.setattr(kmeans, "choose_starts", lambda *args: models)
    with point_blocks(create_features_df(spark, values), FEATURES) as blocks:
        assert [fit.cost for fit in kmeans.fit_each_k(blocks, 3)] == [3754, 4, 2.5]


@pytest.mark.parametrize("refill, sizes", [(False, [4, 0]), (True, [2, 2])])
def test_empty_cluster_keeps_its_center_unless_refill_is_enabled(spark, refill, sizes):
    initial_model = ClusterModel(FEATURES, np.array([[5.0, 0.0], [99.0, 99.0]]))
    with point_blocks(
        create_features_df(spark, [[0, 0], [1, 0], [9, 0], [10, 0]]), FEATURES
    ) as blocks:
        (fit,) = refine(blocks, [initial_model], UNTIL_CONVERGED, refill)
    assert list(fit.sizes) == sizes
    assert (fit.model.centers[1] == 99).all() != refill


def test_cached_blocks_lost_during_fit_are_recomputed(spark, blobs, monkeypatch):
    df = create_features_df(spark, blobs)
    original_measure = kmeans.measure
    baseline_fit = fit_kmeans(df, FEATURES, KMeansSpec(4))

    def evict_blocks_and_measure(*args):
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return original_measure(*args)

    monkeypatch.setattr(kmeans, "measure", evict_blocks_and_measure)
    recovered_fit = fit_kmeans(df, FEATURES, KMeansSpec(4))
    assert recovered_fit.model.centers == close_to(baseline_fit.model.centers)


@pytest.mark.parametrize("max_terms", [0, 1000], ids=["arrow", "sql"])
def test_ties_use_lowest_cluster_id_and_invalid_rows_score_null(
    spark, monkeypatch, max_terms
):
    monkeypatch.setattr(geometry, "MAX_FORMULA_TERMS", max_terms)
    model = ClusterModel(FEATURES, np.array([[2.0, 0.0], [0.0, 0.0], [0.0, 0.0]]))
    expected = [
        (1.0, 0.0, 0, 1.0),
        (0.0, 3.0, 1, 9.0),
        *[(invalid_value, 0.0, None, None) for invalid_value in (None, NAN, INF)],
    ]
    df = spark.createDataFrame([row[:2] for row in expected], FEATURES)
    assert_rows_equal(model.score(df), expected)


def test_model_json_round_trip_is_lossless(spark, blobs):
    scaler = RobustScaler(tuple(FEATURES), (1 / 3, 0.0), 9)
    model = ClusterModel(FEATURES, blobs[:3]).scaled_by(scaler)
    restored = ClusterModel.from_dict(json.loads(json.dumps(model.to_dict())))
    assert restored.scaler == scaler
    np.testing.assert_array_equal(restored.centers, model.centers)
    expected = brute_force.assign(
        brute_force.scale(blobs, np.array(scaler.ranges)), model.centers
    )
    assert_rows_equal(
        restored.assign(create_features_df(spark, blobs)), zip(*blobs.T, *expected)
    )
