"""Tests for per-group operators, with thresholds lowered to exercise the large-table code paths."""

import numpy as np
import pandas as pd
import pytest

from cellarscope.functions.geometry import array_to_columns
from cellarscope.operators import grouped_kmeans, joins
from cellarscope.operators.grouped_kmeans import assign_per_group, fit_kmeans_per_group
from cellarscope.operators.joins import large_groups
from cellarscope.operators.kernels import fit_groups
from cellarscope.operators.kmeans import UNTIL_CONVERGED, StoppingCriteria
from cellarscope.operators.scaling import robust_scale_per_group
from cellarscope.plans import (
    evaluation,
    evaluation_sql,
    maintenance,
    maintenance_sql,
    preparation_sql,
    profiling,
    profiling_sql,
)
from cellarscope.plans.inputs import read_valid_samples
from cellarscope.schema import SELECTED_FEATURES
from tests.support.checks import assert_matches_sql, assert_rows_equal, assert_converged


@pytest.fixture
def tiny_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)


@pytest.fixture
def batch_rows(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    batch_size = 50
    spark.conf.set(config_key, batch_size)
    yield batch_size
    spark.conf.unset(config_key)


def test_broadcasts_only_hot_keys_when_group_count_exceeds_limit(
    spark, tiny_broadcasts
):
    sizes = {None: 40, 1: 30, **dict.fromkeys(range(2, 12), 2), 12: 1}
    keys = [(key,) for key, size in sizes.items() for _ in range(size)]
    df = spark.createDataFrame(keys, "key int")
    groups = large_groups(df, "key", max_rows=1)
    assert_rows_equal(groups._split()[0], [(None, 40), (1, 30)])
    assert_rows_equal(
        groups.attach(df), [(key, sizes[key]) for (key,) in keys if key != 12]
    )
    assert_rows_equal(groups.exclude(df), [(12,)])


@pytest.mark.parametrize(
    "query, sql",
    [
        (evaluation.winery_cluster_scores, evaluation_sql.WINERY_SCORES),
        (profiling.winery_grade_counts, profiling_sql.WINERY_GRADE_SHARES),
        (maintenance.upsert_samples, maintenance_sql.MERGED_SAMPLES),
    ],
    ids=["silhouettes", "shares", "merge"],
)
def test_results_do_not_depend_on_broadcasting(
    spark, awkward, tiny_broadcasts, query, sql
):
    assert_matches_sql(query(spark, awkward.path), awkward, sql)


@pytest.mark.parametrize("max_group_rows", [0, 50])
def test_scaling_is_consistent_for_large_and_small_groups(
    spark, awkward, tiny_broadcasts, max_group_rows
):
    columns = ["sample_id", "winery_id", *SELECTED_FEATURES]
    samples = read_valid_samples(spark, awkward.path).select(*columns)
    scaled = robust_scale_per_group(
        samples, SELECTED_FEATURES, "winery_id", max_group_rows
    )
    assert_matches_sql(scaled, awkward, preparation_sql.FEATURES_SCALED_BY_WINERY)


def test_large_groups_are_fitted_on_all_rows(spark):
    rng = np.random.default_rng(5)
    groups = {
        "cloud": rng.normal(size=(2000, 2)) + 6 * rng.integers(3, size=(2000, 1)),
        "rare rows": np.array([[1.5, 1.5]] * 1500 + [[1.5, 2.0], [9.0, 9.0]]),
        "equal rows": np.full((700, 2), 0.1),
        "small": rng.normal(size=(10, 2)),
        "single": np.zeros((1, 2)),
    }
    pdf = pd.concat(
        pd.DataFrame(values, columns=["x", "y"]).assign(lot=name)
        for name, values in groups.items()
    )
    df = spark.createDataFrame(pdf)
    models = fit_kmeans_per_group(
        df, ["x", "y"], "lot", k=3, max_task_rows=30
    ).frame.collect()
    assert sorted(model.lot for model in models) == sorted(groups)
    for model in models:
        assert model.n_total == len(groups[model.lot])
        assert_converged(
            groups[model.lot], np.array(model.centers), k=3, max_gain=0.001
        )


@pytest.mark.parametrize("k, max_iterations", [(2, 20), (3, 2)])
def test_distributed_and_single_task_fits_produce_same_centers(
    spark, awkward, k, max_iterations
):
    samples = read_valid_samples(spark, awkward.path)
    stopping_criteria = StoppingCriteria(max_iterations)

    def fit_and_summarize(df, max_task_rows):
        models = fit_kmeans_per_group(
            df, SELECTED_FEATURES, "winery_id", k, stopping_criteria, max_task_rows
        )
        center_columns = array_to_columns("centers[cluster]", SELECTED_FEATURES)
        assignments = assign_per_group(df, SELECTED_FEATURES, models, k)
        return assignments.groupBy("winery_id", "cluster", *center_columns).count()

    assert_rows_equal(
        fit_and_summarize(samples.repartition(5), 20),
        fit_and_summarize(samples, 10_000).collect(),
    )


def test_small_groups_are_fitted_intact_in_bounded_batches(
    spark, monkeypatch, batch_rows
):
    rng = np.random.default_rng(6)
    sizes = {
        None: 3 * batch_rows + 1,
        **{lot: lot for lot in range(1, 2 * batch_rows + 1)},
    }
    groups = {lot: rng.normal(size=(size, 2)) for lot, size in sizes.items()}
    rows = [
        (lot, *point) for lot, values in groups.items() for point in values.tolist()
    ]
    df = spark.createDataFrame(rows, "lot int, x double, y double").repartition(3)
    max_rows = batch_rows + max(sizes.values())

    def fit_with_row_limit(points, *args, **kwargs):
        if len(points) > max_rows:
            raise MemoryError(f"{len(points)} rows at once")
        return fit_groups(points, *args, **kwargs)

    monkeypatch.setattr(grouped_kmeans, "fit_groups", fit_with_row_limit)
    models = fit_kmeans_per_group(df, ["x", "y"], "lot").frame
    assert_rows_equal(models.select("lot", "n_total"), sizes.items())
    for lot, n_total, actual_centers in models.collect():
        expected_centers, is_nonempty = fit_groups(
            groups[lot], np.array([n_total]), 2, **vars(UNTIL_CONVERGED)
        )
        np.testing.assert_allclose(
            actual_centers, expected_centers[is_nonempty], rtol=0, atol=1e-12
        )
