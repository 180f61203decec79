"""Tests for the end-to-end jobs, from export files to result tables."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import RobustScaler

from cellarscope import cli
from cellarscope.functions.grades import confusion_counts
from cellarscope.operators.mllib import with_ml_vector
from cellarscope.plans import ingest_sql, studies
from cellarscope.plans.maintenance import load_model
from cellarscope.schema import FIELDS, MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.exports import read_delimited
from cellarscope.sources.outputs import OutputFolder
from tests.support import brute_force
from tests.support.checks import (
    assert_good_clusters,
    assert_matches_sql,
    assert_rows_equal,
    assert_converged,
    close_to,
    mean_split_inertia,
)
from tests.support.lab import to_feature_matrix
from tests.support.made_up import HEADER


def assert_report(
    report: pd.DataFrame, lines: pd.DataFrame, raw: np.ndarray, labels: np.ndarray
):
    silhouettes = brute_force.silhouettes(raw, labels)
    for row in report.itertuples():
        members = lines[labels == row.cluster]
        assert (row.n, row.n_low, row.n_high) == (
            len(members),
            *brute_force.count_low_high_grades(members),
        )
        assert row.n_total == len(lines)
        assert row.silhouette == close_to(silhouettes.mean())


@pytest.mark.also_on("sf0.001", "all_equal", "no_rows")
def test_raw_study_report_is_consistent_with_centers(spark, lab):
    report = (
        studies.raw_cluster_study(spark, lab.path).toPandas().sort_values("cluster")
    )
    lines = lab.lines()
    raw = to_feature_matrix(lines)
    labels, distances = assert_converged(
        raw, to_feature_matrix(report), k=2, max_gain=0.005
    )
    assert distances.sum() <= 1.1 * mean_split_inertia(
        raw, lines.total_sulfur_dioxide.to_numpy()
    )
    assert_report(report, lines, raw, labels)


def test_preset_study_clusters_on_all_scaled_measurements(spark, lab):
    report = studies.preset_cluster_study(spark, lab.path).toPandas()
    lines = lab.lines(MEASUREMENTS)
    raw = to_feature_matrix(lines, MEASUREMENTS)
    iqr_by_feature = dict(zip(MEASUREMENTS, brute_force.ranges(raw)))
    assert list(report.iqr) == [iqr_by_feature[feature] for feature in report.feature]
    centers = report.pivot(index="cluster", columns="feature", values="center")
    centers = centers.reindex(columns=MEASUREMENTS).to_numpy()
    labels, _ = assert_converged(brute_force.scale(raw), centers, k=4, max_gain=0.02)
    assert_report(report, lines, raw, labels)


@pytest.mark.also_on("one_row")
def test_scaled_study_assigns_cluster_band_and_pca_scores_to_every_line(spark, lab):
    fields = [*SELECTED_FEATURES, "quality"]
    result = (
        studies.scaled_cluster_study(spark, lab.path).toPandas().sort_values(fields)
    )
    np.testing.assert_array_equal(
        result[fields], lab.lines().sort_values(fields)[fields]
    )
    expected_bands = np.where(np.isfinite(result.quality), result.quality > 5, np.nan)
    np.testing.assert_array_equal(result.band, expected_bands)

    raw = to_feature_matrix(result)
    if len(np.unique(raw, axis=0)) > 1:
        assert to_feature_matrix(result, ["pc1", "pc2", "pc3"]) == close_to(
            brute_force.scores(raw, 3), 1e-6
        )
    scaled = brute_force.scale(raw)
    baseline_inertia = mean_split_inertia(scaled, result.pc1.to_numpy(float))
    assert_good_clusters(
        scaled, result.cluster.to_numpy(), 2, 0.98, 1.1 * baseline_inertia
    )


def test_study_writes_consistent_tables(spark, awkward, tmp_path):
    lines_path = f"{awkward.path}/lab_lines.parquet"
    report_df = studies.run_cluster_study(
        spark, lines_path, tmp_path, k=3, scale_data=True
    )
    output = OutputFolder(spark, tmp_path)
    assert_matches_sql(output.read("grade_counts"), awkward, ingest_sql.LINES_PER_GRADE)

    clustered = output.read("clustered").toPandas()
    quarantine = output.read("quarantine").toPandas()
    assert len(clustered) == len(awkward.lines()) == report_df.first().n_total
    assert len(clustered) + len(quarantine) == len(awkward.lines([]))
    assert quarantine.raw_line.notna().all()
    assert set(quarantine.bad_feature) <= set(SELECTED_FEATURES)

    raw = to_feature_matrix(clustered)
    assert set(FIELDS) <= set(clustered.columns)
    np.testing.assert_array_equal(np.stack(clustered.features), raw)
    np.testing.assert_array_equal(
        np.stack(clustered.scaled_features), brute_force.scale(raw)
    )
    centers = to_feature_matrix(
        output.read("centers").toPandas().sort_values("cluster")
    )
    np.testing.assert_array_equal(load_model(spark, tmp_path).centers, centers)
    assert list(clustered.cluster) == list(
        brute_force.assign(brute_force.scale(raw), centers)[0]
    )

    assert output.read("components").count() == 21
    assert_rows_equal(
        output.read("points_2d"), output.read("points_3d").drop("pc3").collect()
    )
    assert {row.band for row in output.read("points_3d").collect()} == {0, 1, 2, None}
    histogram = output.read("histogram").toPandas()
    assert (len(histogram), histogram.n.sum()) == (
        100,
        np.isfinite(clustered.quality).sum(),
    )


def test_csv_study_matches_mllib_when_enabled(spark, open_lab, tmp_path):
    export_path = str(tmp_path / "export.csv")
    open_lab("sf0.001").samples(FIELDS).to_csv(
        export_path, sep=";", columns=FIELDS, index=False
    )
    report_df = studies.run_cluster_study(
        spark, export_path, tmp_path / "out", k=3, use_mllib=True
    )

    features_df = with_ml_vector(read_delimited(spark, export_path), SELECTED_FEATURES)
    model = KMeans(k=3, seed=1, predictionCol="cluster").fit(features_df)
    clustered_df = model.transform(features_df)
    silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(clustered_df)
    clusters = enumerate(zip(model.clusterCenters(), model.summary.clusterSizes))
    assert_rows_equal(
        report_df.select("cluster", *SELECTED_FEATURES, "n", "silhouette"),
        [(cluster, *center, n, silhouette) for cluster, (center, n) in clusters],
    )
    confusion_df = OutputFolder(spark, tmp_path / "out").read("confusion")
    assert_rows_equal(confusion_df, clustered_df.agg(*confusion_counts()).collect())


def test_scaled_study_matches_mllib_when_enabled(spark, open_lab, tmp_path):
    export_path = str(tmp_path / "export.csv")
    open_lab("sf0.001").samples(FIELDS).to_csv(
        export_path, sep=";", columns=FIELDS, index=False
    )
    result_df = studies.run_scaled_study(
        spark, export_path, tmp_path / "out", use_mllib=True
    )

    features_df = with_ml_vector(read_delimited(spark, export_path), SELECTED_FEATURES)
    scaled_df = (
        RobustScaler(inputCol="features", outputCol="scaled")
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=2, seed=1, featuresCol="scaled", predictionCol="cluster").fit(
        scaled_df
    )
    columns = [*SELECTED_FEATURES, "cluster"]
    assert_rows_equal(
        result_df.select(columns), model.transform(scaled_df).select(columns).collect()
    )


@pytest.mark.also_on("sf0.001", "no_rows")
def test_lineage_maps_each_input_line_to_its_output_row(spark, lab, tmp_path):
    lineage_df = studies.run_traced_study(spark, lab.path, tmp_path)
    join_keys = ["file_id", "line_no"]
    lines = lab.frame("FROM lab_lines ORDER BY file_id, line_no")
    result = lines.merge(
        lineage_df.toPandas(), how="outer", on=join_keys, validate="1:1"
    )
    is_blank = lines.raw_line.str.strip(" \t") == ""
    assert list(result.index[result.status == "blank"]) == list(lines.index[is_blank])
    headers = lines[~is_blank].drop_duplicates("file_id")
    assert list(result.index[result.status == "header"]) == list(headers.index)
    assert (
        result[result.status != "clustered"][["band", "pc1", "cluster"]]
        .isna()
        .all(axis=None)
    )

    output = OutputFolder(spark, tmp_path)
    quarantined = result[result.status == "quarantined"][[*join_keys, "raw_line"]]
    assert len(quarantined) == len(lab.lines([])) - len(lab.lines())
    assert_rows_equal(
        output.read("quarantine").select(*quarantined), quarantined.to_numpy().tolist()
    )
    clustered = result[result.status == "clustered"]
    assert len(clustered) == len(lab.lines())
    if len(clustered) > 100:
        fields = clustered.raw_line.str.replace('"', "").str.split(";", expand=True)
        raw = (
            fields[list(map(FIELDS.index, SELECTED_FEATURES))]
            .to_numpy(np.float32)
            .astype(float)
        )
        pca_scores = brute_force.scores(raw, 3)
        assert to_feature_matrix(clustered, ["pc1", "pc2", "pc3"]) == close_to(
            pca_scores, 1e-6
        )
        baseline_inertia = mean_split_inertia(raw, pca_scores[:, 0])
        assert_good_clusters(
            raw, clustered.cluster.to_numpy(int), 2, 0.98, 1.1 * baseline_inertia
        )
    expected_df = lineage_df.where("status = 'clustered'").select(
        *join_keys, "cluster", "band"
    )
    for table_name in ("points_3d", "points_2d", "feature_points"):
        assert_rows_equal(
            output.read(table_name).select(expected_df.columns), expected_df.collect()
        )


@pytest.mark.parametrize("k", [1, 8])
def test_study_rejects_unsupported_k_before_writing(spark, tmp_path, k):
    with pytest.raises(ValueError, match="from 2 to 7"):
        studies.run_cluster_study(spark, "nowhere", tmp_path, k=k)
    assert not list(tmp_path.iterdir())


def test_cli_commands_process_directory_of_text_files(spark, tmp_path, capsys):
    input_dir, study_dir, stream_dir = (
        str(tmp_path / name) for name in ("inbox", "study", "live")
    )
    Path(input_dir).mkdir()
    # Two synthetic clusters of samples, plus one malformed line.
    lines = [";".join([str(value)] * 11 + ["5"]) for value in (1, 2, 3, 21, 22, 23)]
    Path(input_dir, "week 1.csv").write_text("\n".join([HEADER, *lines, "pending"]))

    expected = [(1, 0), (2, 0), (3, 0), (21, 1), (22, 1), (23, 1)]
    cli.main(["points", input_dir, study_dir])
    assert_rows_equal(
        OutputFolder(spark, study_dir).read("feature_points").select("x", "cluster"),
        expected,
    )
    cli.main(["watch", input_dir, stream_dir, study_dir])
    assert_rows_equal(
        OutputFolder(spark, stream_dir).read("clustered").select("ph", "cluster"),
        expected,
    )

    capsys.readouterr()
    cli.main(["show", stream_dir, "quarantine"])
    assert "pending" in capsys.readouterr().out
