"""Tests for PCA queries and point views against a brute-force decomposition of the input rows."""

import numpy as np
import pandas as pd
import pytest

from cellarscope.plans import clustering, projection, views
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES
from tests.support import brute_force
from tests.support.checks import assert_rows_equal, close_to
from tests.support.lab import LabDataset, filter_finite_rows, to_feature_matrix

pytestmark = pytest.mark.needs_spread

AXES = ["pc1", "pc2", "pc3"]


def expected_loadings(values: np.ndarray, features) -> list[tuple]:
    vectors = brute_force.components(values)[1][:3]
    return [
        (i + 1, *entry)
        for i, vector in enumerate(vectors)
        for entry in zip(features, vector)
    ]


def expected_points(lab: LabDataset, k: int = 2) -> pd.DataFrame:
    samples = lab.samples()
    samples[AXES] = brute_force.scores(to_feature_matrix(samples), 3)
    samples["cluster"] = brute_force.assign(to_feature_matrix(samples), lab.styles(k))[
        0
    ]
    grade = samples.quality
    threshold_masks = {2: [grade > 5], 4: [grade >= 5, grade > 5, grade > 6]}[k]
    samples["band"] = np.where(
        np.isfinite(grade), np.sum(threshold_masks, axis=0), np.nan
    )
    return samples


def test_loadings(spark, lab):
    expected = expected_loadings(to_feature_matrix(lab.samples()), SELECTED_FEATURES)
    assert_rows_equal(projection.pca_loadings(spark, lab.path), expected)


def test_scaled_loadings(spark, lab):
    scaled = brute_force.scale(
        to_feature_matrix(lab.samples(MEASUREMENTS), MEASUREMENTS)
    )
    assert_rows_equal(
        projection.scaled_pca_loadings(spark, lab.path),
        expected_loadings(scaled, MEASUREMENTS),
    )


def test_explained_variance(spark, lab):
    variances, _ = brute_force.components(
        to_feature_matrix(lab.samples(MEASUREMENTS), MEASUREMENTS)
    )
    expected = zip(
        range(1, 12),
        variances,
        variances / variances.sum(),
        variances.cumsum() / variances.sum(),
    )
    assert_rows_equal(projection.pca_explained_variance(spark, lab.path), expected)


def test_identical_rows_have_zero_variance_and_null_ratios(spark, open_lab):
    result = projection.pca_explained_variance(spark, open_lab("all_equal").path)
    assert_rows_equal(
        result, [(component, 0.0, None, None) for component in range(1, 12)]
    )


def test_arrivals_are_projected_onto_sample_components(spark, lab):
    result = (
        projection.project_arrivals(spark, lab.path)
        .toPandas()
        .sort_values("message_id")
    )
    passthrough_cols = ["message_id", "sample_id", "quality"]
    np.testing.assert_array_equal(
        result[passthrough_cols], lab.messages([])[passthrough_cols]
    )
    is_usable = result.message_id.isin(lab.messages().message_id)
    _, vectors = brute_force.components(to_feature_matrix(lab.samples()))
    assert to_feature_matrix(result[is_usable], AXES) == close_to(
        to_feature_matrix(lab.messages()) @ vectors[:3].T
    )
    assert result[~is_usable][AXES].isna().all(axis=None)


def test_residual_outliers(spark, lab):
    samples = lab.samples()
    centered = to_feature_matrix(samples) - to_feature_matrix(samples).mean(axis=0)
    vectors = brute_force.components(centered)[1][:3]
    samples["residual"] = (
        np.square(centered - centered @ vectors.T @ vectors).sum(axis=1).round(10)
    )
    outliers = samples.sort_values(["residual", "sample_id"], ascending=[False, True])[
        :100
    ]
    result = (
        projection.pca_residual_outliers(spark, lab.path)
        .toPandas()
        .sort_values("rank_no")
    )
    assert list(result.rank_no) == list(range(1, 101))
    assert list(result.sample_id) == list(outliers.sample_id)
    assert result.residual.to_numpy() == close_to(outliers.residual.to_numpy())


def test_first_component_is_computed_per_winery(spark, lab):
    expected = []
    for winery_id, group in lab.samples().groupby("winery_id", dropna=False):
        if len(np.unique(to_feature_matrix(group), axis=0)) > 1:
            variances, vectors = brute_force.components(to_feature_matrix(group))
            key = None if pd.isna(winery_id) else winery_id
            expected.append(
                (
                    key,
                    len(group),
                    variances[0],
                    variances[0] / variances.sum(),
                    *vectors[0],
                )
            )
    assert_rows_equal(projection.winery_components(spark, lab.path), expected)


def test_embedding_projection(spark, lab):
    result = (
        projection.embedding_projection(spark, lab.path)
        .toPandas()
        .sort_values("vec_id")
    )
    embeddings, vectors = lab.embeddings()
    assert list(result.vec_id) == list(embeddings.vec_id)
    assert to_feature_matrix(result, AXES) == close_to(brute_force.scores(vectors, 3))
    assert len(result[AXES].drop_duplicates()) == len(np.unique(vectors, axis=0))


@pytest.mark.parametrize(
    "query, k",
    [(views.pca_points_3d, 2), (views.pca_points_2d, 2), (views.aligned_points_2d, 4)],
)
def test_points_have_expected_scores_cluster_and_band(spark, lab, query, k):
    result = query(spark, lab.path).toPandas().sort_values("sample_id")
    expected = expected_points(lab, k)
    assert list(result.sample_id) == list(expected.sample_id)
    assert to_feature_matrix(result, result.columns) == close_to(
        to_feature_matrix(expected, result.columns)
    )


def test_facets_are_aggregated_by_grade_and_cluster(spark, lab):
    groups = filter_finite_rows(expected_points(lab), ["quality"]).groupby(
        ["quality", "cluster"]
    )
    expected = [
        (
            *key,
            len(group),
            *group[["pc1", "pc2"]].agg(["min", "mean", "max"]).to_numpy().T.ravel(),
        )
        for key, group in groups
    ]
    assert_rows_equal(views.pca_grade_facets(spark, lab.path), expected)


def test_density_grid_counts_every_point(spark, lab):
    points = expected_points(lab).fillna({"band": -1})
    scores = to_feature_matrix(points, ["pc1", "pc2"])
    bin_indices = np.floor(100 * (scores - scores.min(axis=0)) / np.ptp(scores, axis=0))
    points[["x", "y"]] = np.minimum(bin_indices, 99)
    counts = points.groupby(["x", "y", "cluster", "band"]).size()
    result = views.pca_density_grid(spark, lab.path).fillna({"band": -1})
    assert_rows_equal(result, [(*cell, n) for cell, n in counts.items()])


@pytest.mark.also_on("sf0.01")
def test_scatter_sample_is_unbiased_within_each_grade(spark, lab):
    result = views.scatter_point_sample(spark, lab.path).toPandas()
    graded = filter_finite_rows(expected_points(lab), ["quality"])
    assert set(result.quality) == set(graded.quality)
    assert result.sample_id.is_unique
    for grade, group in graded.groupby("quality"):
        sampled = result[result.quality == grade]
        sample_size = min(len(group), 500)
        assert sorted(sampled.draw_no) == list(range(1, sample_size + 1))
        assert (sampled.weight == len(group) / sample_size).all()
        expected = group.set_index("sample_id").loc[sampled.sample_id]
        assert to_feature_matrix(sampled, AXES[:2]) == close_to(
            to_feature_matrix(expected, AXES[:2])
        )
        for column in ["pc1", "pc2", "sample_id"]:
            margin = 5 * group[column].std(ddof=0) / sample_size**0.5
            assert abs(sampled[column].mean() - group[column].mean()) <= margin + 1e-6


@pytest.mark.parametrize("tables", ["one_row", "no_rows"])
@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_on_components,
        projection.pca_loadings,
        projection.scaled_pca_loadings,
        projection.pca_explained_variance,
        projection.pca_residual_outliers,
        projection.winery_components,
        projection.embedding_projection,
        views.pca_points_3d,
        views.aligned_points_2d,
        views.pca_grade_facets,
        views.pca_density_grid,
        views.scatter_point_sample,
    ],
)
def test_result_is_empty_with_fewer_than_two_rows(spark, open_lab, tables, query):
    assert query(spark, open_lab(tables).path).collect() == []


def test_arrivals_have_null_scores_without_components(spark, open_lab):
    result = projection.project_arrivals(spark, open_lab("one_row").path)
    assert_rows_equal(result.select(*AXES), [(None, None, None)])
