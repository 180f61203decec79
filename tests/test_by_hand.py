"""Tests for queries on six synthetic samples, checked against hand-calculated values.

All eleven measurements of a sample have the same value x. The two style centers are at 0 and 10,
so the squared distances over the seven selected features are 7 x^2 and 7 (x - 10)^2 respectively.
"""

from datetime import date, datetime
from pathlib import Path

import pytest

from cellarscope.plans import evaluation, preparation, profiling, views
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming import monitors
from tests.support.checks import assert_rows_equal
from tests.support.made_up import INF, NAN, write_table

# (sample_id, winery_id, measurement, grade). The fixture adds sample 6: null grade, only pH is NaN.
SAMPLES = [
    (1, 1, 1.0, 5.0),
    (2, 1, 3.0, 5.0),
    (3, 1, 7.0, 7.0),
    (4, 1, 9.0, 7.0),
    (5, None, 5.0, 6.0),
]
INVALID_MEASUREMENTS = [NAN if name == "ph" else 2.0 for name in MEASUREMENTS]
# (message_id, tested_at, measurement, grade). 6 January 2025 is a Monday.
MESSAGES = [
    (1, datetime(2025, 1, 5, 23, 59), 1.0, 5.0),
    (1, datetime(2025, 1, 5, 23, 59), 1.0, 5.0),
    (2, datetime(2025, 1, 6), 2.0, 6.0),
    (3, datetime(2025, 1, 12), 8.0, 5.5),
    (4, datetime(2025, 2, 1), 10.0, None),
    (5, None, 1.0, 5.0),
    (6, datetime(2025, 1, 6), INF, 5.0),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("by_hand")
    sent_at = datetime(2025, 3, 1)
    samples = [
        (sample_id, winery_id, None, *[x] * 11, grade)
        for sample_id, winery_id, x, grade in SAMPLES
    ]
    messages = [
        (message_id, message_id, 1, 1, tested_at, sent_at, *[x] * 11, grade)
        for message_id, tested_at, x, grade in MESSAGES
    ]
    rows_by_table = {
        "lab_samples": [*samples, (6, None, None, *INVALID_MEASUREMENTS, None)],
        "lab_arrivals": messages,
        "given_centers": [(20, "full", *[10.0] * 11), (10, "light", *[0.0] * 11)],
        "center_colors": [(10, 1.0, 0.5, 0.0), (30, 0.0, 0.0, 1.0)],
    }
    for name, rows in rows_by_table.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def test_feature_grade_ranking(spark, tables):
    # Deviations from the mean: -4, -2, 2, 4, 0 (feature) and -1, -1, 1, 1, 0 (grade).
    # Feature means per grade: 2, 8 and 5.
    ranking = profiling.feature_grade_ranking(spark, tables).filter("rank_no <= 2")
    stats = 5, 12 / (40 * 4) ** 0.5, 36 / 40
    expected = [
        ("fixed_acidity", *stats, 1, False),
        ("volatile_acidity", *stats, 2, True),
    ]
    assert_rows_equal(ranking, expected)


def test_feature_validity(spark, tables):
    validity = profiling.feature_validity(spark, tables).filter(
        "feature IN ('ph', 'sulphates')"
    )
    expected = [
        ("ph", True, 0, 1, 0, 1, 6, 5, 5),
        ("sulphates", False, 0, 0, 0, 0, 6, 5, 5),
    ]
    assert_rows_equal(validity, expected)


def test_grade_feature_profiles(spark, tables):
    profiles = profiling.grade_feature_profiles(spark, tables).filter("feature = 'ph'")
    expected = [(5, 2, 2, 2**0.5, 1, 3), (6, 1, 5, None, 5, 5), (7, 2, 8, 2**0.5, 7, 9)]
    assert_rows_equal(profiles.drop("feature"), expected)


def test_winery_grade_counts(spark, tables):
    known_winery_rows = [(1, 5, 2, 0.5, 1 / 3), (1, 7, 2, 0.5, 1 / 3)]
    null_winery_rows = [(None, 6, 1, 0.5, 1 / 6), (None, None, 1, 0.5, 1 / 6)]
    assert_rows_equal(
        profiling.winery_grade_counts(spark, tables),
        known_winery_rows + null_winery_rows,
    )


def test_winery_robust_scale(spark, tables):
    # For 1, 3, 7 and 9, Q1 = 1 and Q3 = 7. A single-sample group has an IQR of zero.
    scaled = preparation.winery_robust_scale(spark, tables).select("sample_id", "ph")
    assert_rows_equal(scaled, [(1, 1 / 6), (2, 3 / 6), (3, 7 / 6), (4, 9 / 6), (5, 0)])


def test_winery_cluster_scores(spark, tables):
    # Silhouette terms per feature: a = 4; b = (36 + 64) / 2 for the outer samples
    # and (16 + 36) / 2 for the inner samples.
    expected = [
        (1, 4, (46 / 50 + 22 / 26) / 2, 2, 0, 0, 2),
        (None, 1, None, 0, 0, 1, 0),
    ]
    assert_rows_equal(evaluation.winery_cluster_scores(spark, tables), expected)


def test_cluster_extremes(spark, tables):
    # Sample 5 is equidistant from both centers; ties go to the lower cluster index.
    expected = [
        (0, "nearest", 1, 1, 5, 7),
        (0, "farthest", 1, 5, 6, 175),
        (1, "nearest", 1, 4, 7, 7),
        (1, "farthest", 1, 3, 7, 63),
    ]
    assert_rows_equal(views.cluster_extremes(spark, tables, count=1), expected)


def test_attach_cluster_colors(spark, tables):
    light = (0, "light", 1, 0.5, 0, 3)
    full = (1, "full", None, None, None, 2)
    expected = [(1, *light), (2, *light), (3, *full), (4, *full), (5, *light)]
    assert_rows_equal(views.attach_cluster_colors(spark, tables), expected)


def test_weekly_confusion(spark, tables):
    expected = [(date(2024, 12, 30), 1, 0, 0, 0), (date(2025, 1, 6), 0, 1, 1, 0)]
    assert_rows_equal(monitors.stream_weekly_confusion(spark, tables), expected)


def test_cluster_drift(spark, tables):
    # Squared distances of the stored samples: 7, 63 and 175 in cluster 0; 63 and 7 in cluster 1.
    expected = [
        (date(2025, 1, 1), 0, 2, 2 / 3, 17.5, 0.6, 245 / 3),
        (date(2025, 1, 1), 1, 1, 1 / 3, 28, 0.4, 35),
        (date(2025, 2, 1), 1, 1, 1, 0, 0.4, 35),
    ]
    assert_rows_equal(monitors.stream_cluster_drift(spark, tables), expected)


def test_write_vectors_quarantines_invalid_samples(spark, tables, tmp_path):
    samples = read_table(spark, tables, "lab_samples")
    vectors = preparation.write_vectors(samples, SELECTED_FEATURES, tmp_path)
    assert_rows_equal(vectors, [(sample_id, [x] * 7) for sample_id, _, x, _ in SAMPLES])
    quarantine = OutputFolder(spark, tmp_path).read("quarantine")
    assert_rows_equal(quarantine.select("sample_id", "bad_feature"), [(6, "ph")])


def test_facets_are_partitioned_by_grade(spark, tables, tmp_path):
    views.write_grade_facets(views.pca_points_2d(spark, tables), tmp_path)
    (facets_dir,) = OutputFolder(spark, tmp_path).folders("facets")
    assert len(list(Path(facets_dir).glob("quality=*"))) == 3
    high_grade_df = spark.read.parquet(f"{facets_dir}/quality=7.0").select(
        "sample_id", "pc1", "cluster"
    )
    assert_rows_equal(high_grade_df, [(3, 7 * 7**0.5, 1), (4, 9 * 7**0.5, 1)])
