"""Tests for the clustering model selection queries."""

import numpy as np
import pandas as pd
import pytest

from cellarscope.operators.blocks import point_blocks
from cellarscope.operators.kernels import sort_by_norm
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec, choose_starts
from cellarscope.operators.subset_search import rank_feature_subsets
from cellarscope.plans import selection
from cellarscope.plans.inputs import read_valid_samples
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.journal import StoredTable
from cellarscope.sources.outputs import OutputFolder
from tests.support import brute_force
from tests.support.checks import assert_rows_equal, assert_converged, close_to
from tests.support.lab import to_feature_matrix


def test_sweep_metrics_are_consistent_with_centers(spark, lab):
    result = selection.settings_sweep(spark, lab.path).toPandas().sort_values("cluster")
    settings = lab.frame("FROM run_settings WHERE k BETWEEN 2 AND 7")
    assert set(result.setting_id) <= set(settings.setting_id)
    for setting in settings.itertuples():
        fit = result[result.setting_id == setting.setting_id]
        features = SELECTED_FEATURES if setting.select_features else MEASUREMENTS
        raw = to_feature_matrix(lab.samples(features), features)
        points = brute_force.scale(raw) if setting.scale_data else raw
        labels, distances = assert_converged(
            points, to_feature_matrix(fit, features), setting.k, max_gain=0.02
        )
        assert list(fit.n) == list(np.bincount(labels))
        assert (
            fit[[name for name in MEASUREMENTS if name not in features]]
            .isna()
            .all(axis=None)
        )
        silhouettes = brute_force.silhouettes(raw, labels)
        for row in fit.itertuples():
            expected = (len(raw), distances.sum(), silhouettes.mean())
            assert (row.n_total, row.cost, row.silhouette) == close_to(expected)


def test_resumed_sweep_skips_completed_settings(spark, awkward, tmp_path, monkeypatch):
    samples_df = read_table(spark, awkward.path, "lab_samples")
    settings_df = read_table(spark, awkward.path, "run_settings")
    original_append = StoredTable.append
    fitted_k_values = []

    def interrupt_after_first_write(table, rows, batch_id):
        if table.folders() or rows.where("setting_id = 3").count():
            raise InterruptedError
        return original_append(table, rows, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", interrupt_after_first_write)
        selection.run_sweep(samples_df, settings_df, tmp_path)
    saved_ids = {
        row.setting_id
        for row in OutputFolder(spark, tmp_path).read("results").collect()
    }
    assert saved_ids in (
        {1, 4},
        {2},
    ), "the stop falls between two settings on the same features"

    def spy_choose_starts(blocks, specs):
        fitted_k_values.extend(spec.k for spec in specs)
        return choose_starts(blocks, specs)

    monkeypatch.setattr(selection, "choose_starts", spy_choose_starts)
    for _ in range(2):
        result_df = selection.run_sweep(samples_df, settings_df, tmp_path)
        assert_rows_equal(
            result_df.groupBy("setting_id").count(), [(1, 2), (2, 7), (3, 3), (4, 2)]
        )
    assert sorted(fitted_k_values) == ([2, 3] if saved_ids == {2} else [3, 7])
    rejected_df = OutputFolder(spark, tmp_path).read("refused_settings")
    assert_rows_equal(rejected_df.select("setting_id", "k"), [(5, 1), (6, 8)])


@pytest.mark.also_on("all_equal")
def test_elbow_is_k_with_cost_farthest_below_chord(spark, lab):
    result = selection.elbow_curve(spark, lab.path).toPandas().sort_values("cluster")
    raw, costs = to_feature_matrix(lab.samples()), []
    for k in range(1, 8):
        fit = result[result.k == k]
        labels, distances = assert_converged(
            raw, to_feature_matrix(fit), k, max_gain=0.02 if k > 1 else 1e-12
        )
        assert list(fit.n) == list(np.bincount(labels))
        assert list(fit.cost) == close_to([distances.sum()] * len(fit))
        assert distances.sum() <= 1.1 * min(costs, default=np.inf)
        costs.append(distances.sum())
    chord_gaps = [
        costs[0] + (costs[6] - costs[0]) * step / 6 - costs[step] for step in range(7)
    ]
    assert (result.is_elbow == (result.k == 1 + np.argmax(chord_gaps))).all()


def test_seed_stability_compares_each_seed_to_lowest_cost_fit(spark, lab):
    result = selection.kmeans_seed_stability(spark, lab.path).toPandas()
    fits = [result[result.seed == seed].sort_values("cluster") for seed in range(1, 6)]
    assignments = [
        assert_converged(
            to_feature_matrix(lab.samples()), to_feature_matrix(fit), 7, 0.02
        )
        for fit in fits
    ]
    best_index = np.argmin([fit.cost.max() for fit in fits])
    for index, (fit, (labels, distances)) in enumerate(zip(fits, assignments)):
        assert list(fit.n) == list(np.bincount(labels))
        for row in fit.itertuples():
            assert row.is_best == (index == best_index)
            assert row.cost == close_to(distances.sum())
            assert row.agreement == close_to(
                brute_force.adjusted_rand(labels, assignments[best_index][0])
            )


@pytest.mark.also_on("sf0.001")
@pytest.mark.needs_spread
def test_each_seed_matches_reference_lloyd_from_same_initial_centers(spark, lab):
    result = selection.kmeans_seed_stability(spark, lab.path).toPandas()
    raw = to_feature_matrix(lab.samples())
    with point_blocks(read_valid_samples(spark, lab.path), SELECTED_FEATURES) as blocks:
        initializations = choose_starts(
            blocks, [KMeansSpec(7, seed, draws=1) for seed in range(1, 6)]
        )
    for seed, init in enumerate(initializations, start=1):
        assert not brute_force.assign(init.centers, raw)[1].any()
        centers, _ = brute_force.lloyd(raw, init.centers)
        fit = result[result.seed == seed].sort_values("cluster")
        assert to_feature_matrix(fit) == close_to(sort_by_norm(centers))


def test_scaling_effect_matches_raw_and_scaled_reference_fits(spark, lab):
    samples = lab.samples()
    initial_centers = lab.styles(2)
    raw = to_feature_matrix(samples)
    variants = {
        "raw": (raw, initial_centers),
        "scaled": (
            brute_force.scale(raw),
            brute_force.scale(initial_centers, brute_force.ranges(raw)),
        ),
    }
    for name, (points, centers) in variants.items():
        samples[name] = brute_force.assign(
            points, brute_force.lloyd(points, centers)[0]
        )[0]
    expected = [
        (*pair, len(rows), *brute_force.count_low_high_grades(rows))
        for pair, rows in samples.groupby([*variants])
    ]
    assert_rows_equal(selection.scaling_effect(spark, lab.path), expected)


def test_subset_search_ranks_every_subset_once(spark, lab):
    result = (
        selection.feature_subset_search(spark, lab.path)
        .toPandas()
        .sort_values("rank_no")
    )
    samples = lab.samples(MEASUREMENTS)
    n_subsets = 2**11 - 1 if len(samples) else 0
    assert list(result.rank_no) == list(range(1, n_subsets + 1))
    assert result.features.nunique() == n_subsets
    assert result.selected.sum() == min(n_subsets, 1)
    assert result.adjusted_rand.dropna().is_monotonic_decreasing
    assert (result.n_total == len(samples)).all()
    assert (result.n_graded == sum(brute_force.count_low_high_grades(samples))).all()


@pytest.fixture
def planted(spark):
    """Return synthetic data where one feature predicts the grade, as (pandas DataFrame, Spark DataFrame, scaler)."""
    rng = np.random.default_rng(3)
    is_high_grade, decoy_group = rng.random((2, 600)) < 0.5
    rows = pd.DataFrame(
        {
            "noise": rng.normal(size=600),
            "signal": is_high_grade * 10 + rng.normal(size=600),
            "decoy": decoy_group * 50 + rng.normal(size=600),
            "quality": np.where(is_high_grade, 7.0, 4.0),
        }
    )
    df = spark.createDataFrame(rows)
    return rows, df, fit_robust_scaler(df, ["noise", "signal", "decoy"])


def assert_equals_separate_fits(ranking: list, rows: pd.DataFrame) -> None:
    has_grade = np.isfinite(rows.quality)
    for subset in ranking:
        scaled = brute_force.scale(to_feature_matrix(rows, subset.features.split(",")))
        variances, axes = brute_force.components(scaled)
        offset = axes[0] * np.sqrt(variances[0])
        centers, _ = brute_force.lloyd(scaled, scaled.mean(axis=0) + [-offset, offset])
        labels, distances = brute_force.assign(scaled, centers)
        expected_ari = brute_force.adjusted_rand(
            labels[has_grade], rows.quality[has_grade] >= 6
        )
        assert (subset.cost, subset.adjusted_rand) == close_to(
            (distances.sum(), expected_ari)
        )


def test_subset_search_finds_informative_feature_and_matches_separate_fits(planted):
    rows, df, scaler = planted
    ranking = rank_feature_subsets(df, scaler).orderBy("rank_no").collect()
    assert (ranking[0].features, ranking[0].accuracy) == ("signal", 1.0)
    assert_equals_separate_fits(ranking, rows)


def test_subset_query_matches_separate_fits_on_overlapping_clusters(spark, open_lab):
    lab = open_lab("sf0.001")
    ranking = (
        selection.feature_subset_search(spark, lab.path).orderBy("rank_no").collect()
    )
    assert_equals_separate_fits(
        ranking[:10] + ranking[10::20], lab.samples(MEASUREMENTS)
    )
