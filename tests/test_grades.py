"""Tests for grade bands, low/high classes and confusion counts."""

import pytest

from cellarscope.functions.grades import (
    BAND_SCHEMES,
    confusion_counts,
    grade_band,
    grade_class,
)
from tests.support.checks import assert_rows_equal
from tests.support.made_up import INF, NAN

# Each row holds a grade, its band under the 2- to 7-band schemes, and its low/high class.
TRUTH_TABLE = [
    (-1e30, 0, 0, 0, 0, None, None, "low"),
    (2.0, 0, 0, 0, 0, None, None, "low"),
    (2.5, 0, 0, 0, 0, 0, 0, "low"),
    (3.0, 0, 0, 0, 0, 0, 0, "low"),
    (4.0, 0, 0, 0, 1, 1, 1, "low"),
    (4.5, 0, 1, 0, 2, 1, 1, "low"),
    (5.0, 0, 1, 1, 2, 2, 2, "low"),
    (5.5, 1, 2, 2, 3, 2, 2, "low"),
    (6.0, 1, 2, 2, 3, 3, 3, "high"),
    (7.0, 1, 2, 3, 4, 4, 4, "high"),
    (7.5, 1, 2, 3, 4, 5, 4, "high"),
    (9.0, 1, 2, 3, 4, 5, 6, "high"),
    (13.5, 1, 2, 3, 4, 5, 10, "high"),
    (14.0, 1, 2, 3, 4, 5, None, "high"),
    (1e30, 1, 2, 3, 4, 5, None, "high"),
    *[(grade, *[None] * 7) for grade in (None, NAN, INF, -INF)],
]


def test_grade_bands_and_classes(spark):
    grades = spark.createDataFrame(
        [row[:1] for row in TRUTH_TABLE], "`panel score` double"
    )
    bands = [grade_band(scheme, "panel score") for scheme in BAND_SCHEMES]
    assert_rows_equal(
        grades.select("*", *bands, grade_class("panel score")), TRUTH_TABLE
    )


@pytest.mark.parametrize("bands", [1, 8])
def test_rejects_unsupported_band_count(bands):
    with pytest.raises(ValueError, match="2 to 7 bands"):
        grade_band(bands)


def test_confusion_counts_with_custom_threshold_and_cluster(spark):
    rows = [
        (3.0, 0),
        (5.0, 1),
        (5.5, 2),
        (6.0, 0),
        (7.0, 0),
        (9.0, 0),
        (None, 0),
        (NAN, 1),
    ]
    clustered = spark.createDataFrame(rows, "quality float, cluster int")
    assert_rows_equal(clustered.agg(*confusion_counts()), [(1, 2, 3, 0)])
    assert_rows_equal(
        clustered.agg(*confusion_counts(threshold=5, cluster=1)), [(0, 1, 1, 4)]
    )
    assert_rows_equal(clustered.limit(0).agg(*confusion_counts()), [(0, 0, 0, 0)])
