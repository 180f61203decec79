"""Tests that queries produce physical plans that scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from cellarscope.plans import (
    clustering,
    evaluation,
    ingest,
    preparation,
    profiling,
    views,
)
from cellarscope.schema import SELECTED_FEATURES


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(query) -> str:
        result: DataFrame = query(spark, awkward.path)
        capsys.readouterr()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        profiling.grade_bands,
        preparation.robust_scale,
        preparation.mean_center,
        clustering.assign_to_centers,
        views.pca_points_3d,
        views.feature_points,
    ],
)
def test_applying_model_avoids_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiling.grade_counts, ["quality"]),
        (profiling.threshold_split, ["sample_id", "quality"]),
        (evaluation.threshold_confusion, [*SELECTED_FEATURES, "quality"]),
    ],
)
def test_scan_prunes_unused_columns(plan_of, query, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert re.findall(r"(\w+):", schema) == columns


def test_preview_pushes_down_sample_id_filter(plan_of):
    plan = plan_of(profiling.preview_rows)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(sample_id,7\)", plan)


def test_csv_scan_pushes_down_line_filter_and_parses_once(plan_of):
    plan = plan_of(ingest.csv_typed_scan)
    assert re.search(r"PushedFilters: .*GreaterThan\(line_no,3\)", plan)
    assert plan.count("from_csv") == 1


@pytest.mark.parametrize("query", [views.cluster_extremes, views.scatter_point_sample])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))
