"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from cellarscope.plans import (
    clustering,
    clustering_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    projection,
    projection_sql,
    views,
    views_sql,
)
from cellarscope.streaming import (
    file_ingest,
    grade_counts,
    monitors,
    results_sql,
    scoring,
)
from tests.support.checks import assert_matches_sql

SQL_BY_QUERY = {
    ingest.csv_typed_scan: ingest_sql.TYPED_ROWS,
    ingest.load_and_profile: ingest_sql.LINES_PER_GRADE,
    ingest.ingest_with_quarantine: ingest_sql.FILE_INGEST_COUNTS,
    profiling.preview_rows: profiling_sql.FIRST_SAMPLES,
    profiling.grade_counts: profiling_sql.SAMPLES_PER_GRADE,
    profiling.grade_slices: profiling_sql.GRADE_PARTITION_SIZES,
    profiling.threshold_split: profiling_sql.GRADE_CLASSES,
    profiling.grade_bands: profiling_sql.GRADE_BANDS,
    profiling.winery_grade_counts: profiling_sql.WINERY_GRADE_SHARES,
    profiling.grade_feature_profiles: profiling_sql.FEATURES_BY_GRADE,
    profiling.feature_grade_ranking: profiling_sql.FEATURES_BY_GRADE_EFFECT,
    profiling.feature_validity: profiling_sql.INVALID_READINGS,
    preparation.assemble_features: preparation_sql.VECTOR_ELEMENTS,
    preparation.robust_stats_exact: preparation_sql.EXACT_QUARTILES,
    preparation.robust_scale: preparation_sql.SCALED_FEATURES,
    preparation.mean_center: preparation_sql.CENTERED_FEATURES,
    preparation.winery_robust_scale: preparation_sql.FEATURES_SCALED_BY_WINERY,
    clustering.assign_to_centers: clustering_sql.NEAREST_STYLES,
    evaluation.silhouette_score: evaluation_sql.SCALED_AND_RAW_SILHOUETTE,
    evaluation.sample_silhouettes: evaluation_sql.SAMPLE_SILHOUETTES,
    evaluation.band_silhouettes: evaluation_sql.BAND_SILHOUETTES,
    evaluation.grade_cluster_histogram: evaluation_sql.GRADE_BY_CLUSTER,
    evaluation.threshold_confusion: evaluation_sql.CONFUSION,
    evaluation.band_cluster_agreement: evaluation_sql.BAND_AGREEMENT,
    evaluation.winery_cluster_scores: evaluation_sql.WINERY_SCORES,
    projection.feature_covariance: projection_sql.COVARIANCES,
    views.feature_points: views_sql.RAW_FEATURE_POINTS,
    views.attach_cluster_colors: views_sql.CLUSTER_ATTRIBUTES,
    views.cluster_extremes: views_sql.CLUSTER_EXTREMES,
    maintenance.export_clustered_samples: maintenance_sql.EXPORTED_SAMPLES,
    maintenance.upsert_samples: maintenance_sql.MERGED_SAMPLES,
    maintenance.refresh_assignments: maintenance_sql.ASSIGNMENT_CHANGES,
    file_ingest.stream_file_ingest: results_sql.ROWS_BY_FILE_AND_CLUSTER,
    grade_counts.stream_grade_counts: results_sql.SAMPLES_PER_LATEST_GRADE,
    scoring.stream_score_arrivals: results_sql.SCORED_MESSAGES,
    monitors.stream_weekly_confusion: results_sql.WEEKLY_CONFUSION,
    monitors.stream_cluster_drift: results_sql.MONTHLY_DRIFT,
}


@pytest.mark.also_on("sf0.001")
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, lab, query):
    assert_matches_sql(query(spark, lab.path), lab, SQL_BY_QUERY[query])
