"""Tests for exports, model persistence and idempotent merges."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cellarscope.operators.features import usable
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.plans import maintenance, maintenance_sql, profiling
from cellarscope.plans.inputs import assign_samples_to_styles, load_style_model
from cellarscope.schema import FIELDS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.journal import Journal
from cellarscope.sources.outputs import OutputFolder
from tests.support import brute_force
from tests.support.checks import (
    assert_good_clusters,
    assert_matches_sql,
    assert_rows_equal,
    mean_split_inertia,
)
from tests.support.lab import to_feature_matrix

# Apply the latest revisions first, so every later batch has only stale messages for some samples.
BATCH_FILTERS = ["revision = 3", "revision = 1", "revision = 2", "revision <= 2"]


def list_partitions(spark, output_dir: Path, table_name: str) -> set[str]:
    (table_dir,) = OutputFolder(spark, output_dir).folders(table_name)
    return {path.name for path in Path(table_dir).glob("*=*")}


def assert_readable_as_parquet(spark, path: str, expected_df) -> None:
    expected_ids = sorted(row.sample_id for row in expected_df.collect())
    assert (
        sorted(row.sample_id for row in spark.read.parquet(path).collect())
        == expected_ids
    )
    assert sorted(pq.read_table(path)["sample_id"].to_pylist()) == expected_ids


def test_export_overwrites_previous_export(spark, awkward, tmp_path):
    scaler = fit_robust_scaler(
        assign_samples_to_styles(spark, awkward.path, 2), SELECTED_FEATURES
    )
    for k in (4, 2):
        clustered_df = assign_samples_to_styles(spark, awkward.path, k)
        export = maintenance.export_clusters(clustered_df, scaler, tmp_path)
        assert list_partitions(spark, tmp_path, "clustered") == {
            f"cluster={c}" for c in range(k)
        }
    assert export.rows.columns == [*clustered_df.columns, "features", "scaled_features"]
    stored_df = OutputFolder(spark, tmp_path).read("clustered")
    assert_rows_equal(stored_df.select(*clustered_df.columns), clustered_df.collect())
    assert_readable_as_parquet(spark, export.path, clustered_df)


def test_grade_partitions_keep_all_columns_and_normalize_negative_zero(
    spark, awkward, tmp_path
):
    samples_df = read_table(spark, awkward.path, "lab_samples")
    profiling.write_grade_partitions(samples_df, tmp_path)
    subset_df = samples_df.where("quality = 0 OR quality = 5.5")
    assert_readable_as_parquet(
        spark, profiling.write_grade_partitions(subset_df, tmp_path).path, subset_df
    )
    assert list_partitions(spark, tmp_path, "slices") == {"grade=0.0", "grade=5.5"}
    assert_rows_equal(
        OutputFolder(spark, tmp_path).read("slices").drop("grade"), subset_df.collect()
    )


def test_reloaded_model_scores_samples_and_arrivals_consistently(spark, lab):
    result = (
        maintenance.saved_model_scoring(spark, lab.path)
        .toPandas()
        .sort_values("row_id")
    )
    stored, arrivals = (
        result[result.origin == origin] for origin in ("samples", "arrivals")
    )
    assert list(stored.row_id) == list(lab.samples([]).sample_id)
    assert list(arrivals.row_id) == list(lab.messages([]).message_id)
    assert list(arrivals.row_id[arrivals.usable]) == list(lab.messages().message_id)
    assert (result.usable == result.cluster.notna()).all()

    samples = lab.samples()
    labels = stored.cluster.dropna().to_numpy(int)
    scaled = brute_force.scale(to_feature_matrix(samples))
    split_inertia = mean_split_inertia(scaled, samples.total_sulfur_dioxide.to_numpy())
    assert_good_clusters(scaled, labels, 2, 0.98, 1.1 * split_inertia)
    if len(samples):
        centers = brute_force.means(scaled, labels, scaled[: labels.max() + 1])
        messages = brute_force.scale(
            to_feature_matrix(lab.messages()),
            brute_force.ranges(to_feature_matrix(samples)),
        )
        assert (
            brute_force.assign(messages, centers)[0] == arrivals.cluster.dropna()
        ).mean() >= 0.98


def test_batched_merge_is_idempotent_and_recovers_from_failed_commit(
    spark, awkward, tmp_path, monkeypatch
):
    messages_df = read_table(spark, awkward.path, "lab_arrivals")
    maintenance.init_samples_table(
        read_table(spark, awkward.path, "lab_samples"), tmp_path
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "add", lambda *args: 1 / 0)
        maintenance.merge_samples(messages_df, tmp_path)
    for batch_filter in BATCH_FILTERS:
        merged_df = maintenance.merge_samples(messages_df.where(batch_filter), tmp_path)
    result = merged_df.select(
        "sample_id", "revision", "winery_id", "tested_at", *FIELDS
    )
    assert_matches_sql(result, awkward, maintenance_sql.MERGED_SAMPLES)


def test_incremental_assignments_match_full_recompute(spark, awkward, tmp_path):
    model = load_style_model(spark, awkward.path, 2)
    messages_df = read_table(spark, awkward.path, "lab_arrivals")
    maintenance.init_assignments_table(
        read_table(spark, awkward.path, "lab_samples"), model, tmp_path
    )
    for batch_filter in BATCH_FILTERS:
        report_df = maintenance.update_assignments(
            messages_df.where(batch_filter), model, tmp_path
        )
    assert_rows_equal(
        report_df.select("change_kind").distinct(), [("kept",), ("skipped",)]
    )

    recomputed_df = model.assign(
        usable(maintenance.upsert_samples(spark, awkward.path), model.features)
    )
    stored_df = OutputFolder(spark, tmp_path).read("assignments")
    assert_rows_equal(stored_df, recomputed_df.select("sample_id", "cluster").collect())


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        maintenance.load_model(spark, tmp_path)
