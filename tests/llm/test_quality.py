"""Tests for document statistics, robust outlier detection and quadratic discriminant analysis."""

from zlib import crc32

import numpy as np
import pytest

from cellarscope.llm import gaussians, outliers
from cellarscope.llm.frames import AliasedFrame
from cellarscope.llm.outliers import fit_outlier_model
from cellarscope.llm.quality import fit_quality_model
from cellarscope.llm.queries import quality_outliers, quality_scores
from cellarscope.llm.statistics import (
    COUNTS,
    STATISTICS,
    statistic_exprs,
    with_statistics,
)
from cellarscope.operators import joins
from tests.llm.support import (
    assert_extra_columns_pass_through,
    to_multiset,
    reference_text_counts,
    create_documents_df,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
)

LABEL_SCHEMA = "doc_id long, quality int"
MIXED_QUALITY_ROWS = [
    (n, generate_corrupted_text(n // 5) if n % 5 == 0 else generate_prose(n, 60 + n))
    for n in range(200)
]


def collect_feature_vectors(docs_df) -> np.ndarray:
    stats = AliasedFrame(with_statistics(docs_df).orderBy("doc_id"))
    return np.array(stats.frame.selectExpr(*statistic_exprs(stats)).collect())


def squared_mahalanobis_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sum(
        (points - center) @ np.linalg.inv(covariance) * (points - center), axis=1
    )


def test_counts_match_hand_computed_values(spark):
    text = "a b c d e é#\n\n \na b c d e é#\nA 1, <2>"
    (row,) = (
        with_statistics(create_documents_df(spark, [(1, text)]))
        .select(*COUNTS)
        .collect()
    )
    assert tuple(row) == (15, 20, 4, 1, 12, 3, 9, 1, 2, 1)


def test_counts_match_reference_on_edge_cases(spark):
    stats_df = with_statistics(
        create_documents_df(spark, make_edge_case_rows()).coalesce(2)
    )
    expected = [
        (doc_id, *reference_text_counts(text)) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(stats_df.select("doc_id", *COUNTS[:5])) == to_multiset(expected)
    assert_extra_columns_pass_through(
        with_statistics, create_documents_df(spark, make_edge_case_rows()[:4]), "counts"
    )


def test_distances_match_reference_concentration_steps(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, text)
            for n, text in MIXED_QUALITY_ROWS
            if not reference_text_counts(text)[4]
        ],
    )
    points = collect_feature_vectors(docs_df)
    n_features = len(STATISTICS)
    ridge = np.diag([outliers.RESOLUTION[name] ** 2 for name in STATISTICS])

    def compute_distances(subset: np.ndarray, support_fraction: float) -> np.ndarray:
        covariance = np.cov(subset.T, bias=True) * gaussians.consistency_factor(
            support_fraction, n_features
        )
        return squared_mahalanobis_distances(
            points, subset.mean(axis=0), covariance + ridge
        )

    distances = squared_mahalanobis_distances(points, np.median(points, axis=0), ridge)
    for _ in range(30):
        distances = compute_distances(
            points[distances.argsort()[: -(-3 * len(points) // 4)]], 0.75
        )
    cutoff = gaussians.chi_square_quantile(0.975, n_features)
    distances = compute_distances(points[distances < cutoff], 0.975)

    stats_df = with_statistics(docs_df)
    flagged_rows = (
        fit_outlier_model(stats_df).flag(stats_df).orderBy("doc_id").collect()
    )
    assert [row.distance for row in flagged_rows] == pytest.approx(np.sqrt(distances))
    assert all(row.kept == (row.doc_id % 5 != 0) for row in flagged_rows)


def test_outlier_baseline_is_per_source_with_fallback_for_small_sources(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 8)
    rows = [(n, generate_prose(n), "aa", "web") for n in range(300)]
    rows += [(1000 + n, generate_prose(n).upper(), "aa", None) for n in range(50)]
    outlier_rows = [
        (-1, generate_prose(1).upper(), "aa", "web"),
        (-2, generate_prose(2), "aa", None),
    ]
    outlier_rows += [
        (-3, generate_prose(3).upper(), "aa", "tiny"),
        (-4, generate_prose(4).upper(), None, "web"),
    ]
    inlier_rows = [
        (2000, generate_prose(5), "aa", "tiny"),
        (2001, generate_prose(6), None, None),
    ]
    stats_df = with_statistics(
        create_documents_df(spark, rows + outlier_rows + inlier_rows)
    )
    rejected_df = fit_outlier_model(stats_df).flag(stats_df).filter("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == [-4, -3, -2, -1]


def test_outlier_model_handles_edge_cases_identical_rows_and_empty_input(spark):
    def flag_outliers(stats_df):
        return fit_outlier_model(stats_df).flag(stats_df)

    edge_case_df = with_statistics(create_documents_df(spark, make_edge_case_rows()))
    flagged_rows = flag_outliers(edge_case_df).collect()
    assert len(flagged_rows) == len(make_edge_case_rows())
    assert all(
        row.distance is None and row.kept != row.base_failed for row in flagged_rows
    )
    identical_rows = flag_outliers(
        with_statistics(create_documents_df(spark, [(1, generate_prose(1))] * 60))
    ).collect()
    assert len(identical_rows) == 60 and all(
        row.kept and row.distance < 1e-6 for row in identical_rows
    )
    assert flag_outliers(with_statistics(create_documents_df(spark, []))).count() == 0
    assert_extra_columns_pass_through(
        flag_outliers, edge_case_df, "group", "groups", "center", "symbols"
    )


def test_chi_square_approximations_match_tabulated_values():
    assert gaussians.chi_square_quantile(0.975, 8) == pytest.approx(17.535, rel=1e-3)
    assert gaussians.consistency_factor(0.75, 8) == pytest.approx(1.296, rel=5e-3)


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    docs_df = create_documents_df(spark, MIXED_QUALITY_ROWS)
    labels = [(n, int(n % 5 != 0)) for n, _ in MIXED_QUALITY_ROWS]
    ignored_labels = [*labels[:9], (3, None), (None, 1), (4, 7), (999, 0)]
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels + ignored_labels, LABEL_SCHEMA), 0.9, 0.5
    )

    points = collect_feature_vectors(docs_df)
    is_high_quality = np.array([label for _, label in labels], bool)
    classes = points[~is_high_quality], points[is_high_quality]
    pooled_cov = sum(np.cov(class_points.T, bias=True) for class_points in classes) / 2
    densities = []
    for class_points in classes:
        blended_cov = 0.1 * np.cov(class_points.T, bias=True) + 0.9 * pooled_cov
        shrunk_cov = 0.5 * blended_cov + np.diag(0.5 * np.diag(blended_cov) + 1e-4)
        kernel = np.exp(
            -squared_mahalanobis_distances(
                points, class_points.mean(axis=0), shrunk_cov
            )
            / 2
        )
        densities.append(
            len(class_points) * kernel / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [row.score for row in model.score(docs_df).orderBy("doc_id").collect()]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_quality_model_handles_edge_cases_and_degenerate_labels(spark):
    def fit(labels):
        return fit_quality_model(
            create_documents_df(spark, MIXED_QUALITY_ROWS),
            spark.createDataFrame(labels, LABEL_SCHEMA),
        )

    docs_df = create_documents_df(spark, make_edge_case_rows())
    model = fit([(0, 0), (1, 1)])
    rows = model.score(docs_df).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    score_by_text = {row.text or "": row.score for row in rows}
    assert all(row.score == score_by_text[row.text or ""] for row in rows)
    for labels, expected_score in [([], 1.0), ([(1, 1)], 1.0), ([(0, 0)], 0.0)]:
        assert {row.score for row in fit(labels).score(docs_df).collect()} == {
            expected_score
        }
    assert model.score(create_documents_df(spark, [])).count() == 0
    assert_extra_columns_pass_through(model.score, docs_df, "n_words", "symbols")


def test_outlier_query_matches_reference_counts_and_flags_low_quality(
    spark, corpus, corpus_dir
):
    rows = quality_outliers(spark, corpus_dir).collect()
    counts = [
        (doc_id, *reference_text_counts(text))
        for doc_id, text in corpus("documents", "doc_id", "text")
    ]
    expected = [
        (*doc_counts, doc_counts[1] < 10 or 100 * doc_counts[5] > 20 * doc_counts[1])
        for doc_counts in counts
    ]
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(corpus("labels", "doc_id", "quality"))
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) >= 0.98


def test_quality_query_accuracy_on_held_out_labels(spark, corpus, corpus_dir):
    rows = quality_scores(spark, corpus_dir).collect()
    labels = corpus("labels", "doc_id", "quality")
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        >= 0.97
    )
