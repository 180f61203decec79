"""End-to-end clustering pipelines that read export files and write a folder of result tables.

All studies write these tables:

- ``grade_counts``: the number of data lines per grade.
- ``quarantine``: rows with a non-finite feature, including their raw text.
- ``scaler``: each feature's interquartile range.
- ``centers``: the cluster centres, in the feature space used for clustering.
- ``components``: the top three principal components of the unscaled features.
- ``clustered``: valid rows with their fields, raw and scaled feature vectors and cluster.
- ``points_3d`` and ``points_2d``: component scores with cluster and grade band.

Rows include ``file_id``, plus ``line_no`` if the input is a table of lines. The fitted model is
saved in the same folder and can be loaded with ``load_model``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.grades import (
    confusion_counts,
    grade_band,
    grade_class_counts,
)
from cellarscope.operators.components import Components, fit_components
from cellarscope.operators.features import get_invalid_rows, usable
from cellarscope.operators.kmeans import Clustering, center_schema, fit_kmeans
from cellarscope.operators.mllib import fit_mllib_kmeans, fit_mllib_scaler
from cellarscope.operators.profile import count_grades
from cellarscope.operators.scaling import RobustScaler, fit_robust_scaler
from cellarscope.operators.silhouette import with_silhouettes
from cellarscope.plans.evaluation import build_grade_cluster_histogram
from cellarscope.plans.maintenance import export_clusters, save_model
from cellarscope.plans.presets import Preset
from cellarscope.plans.views import build_component_points, build_raw_feature_points
from cellarscope.runtime import (
    cached,
    checkpoint,
    run_concurrently,
    new_run_dir,
    create_local_df,
)
from cellarscope.schema import GRADE, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table, get_table_path
from cellarscope.sources.exports import (
    read_exports,
    get_skipped_lines,
    parse_typed_rows,
)
from cellarscope.sources.outputs import OutputFolder

_LINE_ID_COLUMNS = ("file_id", "line_no")
_POINT_COLUMNS = ("band", "pc1", "pc2", "pc3", "cluster")


@dataclass(frozen=True)
class _Study:
    """The fitted models, the written ``clustered`` table, and the views still to be written."""

    fit: Clustering
    components: Components
    clustered: DataFrame
    views: dict[str, DataFrame]


def run_cluster_study(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    k: int = 2,
    scale_data: bool = False,
    select_features: bool = True,
    use_mllib: bool = False,
) -> DataFrame:
    """Cluster the samples in export files and evaluate the clusters against the grades.

    Also writes ``histogram`` (counts by grade and cluster), ``confusion`` (low and high grades
    inside and outside cluster 0) and ``report``. Returns the report: each cluster's centre, ``n``,
    ``n_low`` and ``n_high``, plus ``n_total`` and the mean ``silhouette`` on unscaled features.

    Args:
        input_path: An export file, a folder of them, or a ``.parquet`` table of their lines.
        output_dir: The folder for the result tables, which supersede those of earlier runs.
        k, scale_data, select_features: See :class:`Preset`.
        use_mllib: Use MLlib's slower K-means, to reproduce clusters fitted with MLlib.

    Raises:
        ValueError: If k is not between 2 and 7. Raised before any data is read or written.
    """
    preset = Preset(k, scale_data, select_features)
    output = OutputFolder(spark, output_dir)
    study = _cluster_exports(input_path, output, preset, use_mllib)
    report, _ = run_concurrently(
        spark,
        lambda: _write_grade_comparison(study, output),
        lambda: output.write_all(study.views),
    )
    return report


def run_scaled_study(
    spark: SparkSession, input_path: str, output_dir: str, use_mllib: bool = False
) -> DataFrame:
    """Cluster the scaled samples in export files with k=2 and write the plotting tables.

    Also writes ``feature_points``, the raw-feature view. Returns every clustered line with its
    features, grade, band, three component scores and cluster.

    Args:
        use_mllib: Use MLlib's scaler and K-means, to reproduce clusters fitted with MLlib.
    """
    output = OutputFolder(spark, output_dir)
    points = _write_study_with_views(
        input_path, output, Preset(k=2, scale_data=True), use_mllib
    )
    return points.select(*SELECTED_FEATURES, GRADE, *_POINT_COLUMNS)


def run_traced_study(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Cluster the unscaled samples in ``lab_lines`` with k=2 and report line-level lineage.

    Also writes ``feature_points``. Returns each line's ids, grade and ``status``: blank, header,
    quarantined or clustered. Clustered lines also have a band, three component scores and a cluster.
    """
    output = OutputFolder(spark, output_dir)
    points = _write_study_with_views(
        get_table_path(data_dir, "lab_lines"), output, Preset()
    )

    def with_status(lines: DataFrame, status: str, *extra_columns: str) -> DataFrame:
        return lines.select(
            *_LINE_ID_COLUMNS, F.lit(status).alias("status"), GRADE, *extra_columns
        )

    quarantined = with_status(output.read("quarantine"), "quarantined")
    skipped = get_skipped_lines(read_table(spark, data_dir, "lab_lines"))
    return (
        with_status(points, "clustered", *_POINT_COLUMNS)
        .unionByName(quarantined, allowMissingColumns=True)
        .unionByName(skipped, allowMissingColumns=True)
    )


def raw_cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well two clusters of unscaled selected features separate low and high grades."""
    input_path = get_table_path(data_dir, "lab_lines")
    return run_cluster_study(spark, input_path, new_run_dir(spark, "study"))


def preset_cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all scaled measurements with k=4 and return one row per cluster and feature."""
    preset = Preset(k=4, scale_data=True, select_features=False)
    output = OutputFolder(spark, new_run_dir(spark, "study"))
    input_path = get_table_path(data_dir, "lab_lines")
    report = run_cluster_study(spark, input_path, output.path, **vars(preset))
    metric_columns = ["n", "n_low", "n_high", "n_total", "silhouette"]
    return (
        report.unpivot(
            ["cluster", *metric_columns], list(preset.features), "feature", "center"
        )
        .join(output.read("scaler"), "feature")
        .select("cluster", "feature", "iqr", "center", *metric_columns)
    )


def scaled_cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid export line with its scaled-space cluster, band and component scores."""
    input_path = get_table_path(data_dir, "lab_lines")
    return run_scaled_study(spark, input_path, new_run_dir(spark, "scaled-study"))


def study_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line's status, plus its cluster, band and component scores if any."""
    return run_traced_study(spark, data_dir, new_run_dir(spark, "traced-study"))


def _get_line_id_columns(lines: DataFrame) -> list[str]:
    return [name for name in _LINE_ID_COLUMNS if name in lines.columns]


def _write_study_with_views(
    input_path: str, output: OutputFolder, preset: Preset, use_mllib: bool = False
) -> DataFrame:
    """Write a study with all three views, and return its lines with band and component scores."""
    study = _cluster_exports(input_path, output, preset, use_mllib)
    feature_points = build_raw_feature_points(
        study.clustered, _get_line_id_columns(study.clustered)
    )
    output.write_all({**study.views, "feature_points": feature_points})
    return study.clustered.withColumns(
        {"band": grade_band(2), **study.components.scores(3)}
    )


def _cluster_exports(
    input_path: str, output: OutputFolder, preset: Preset, use_mllib: bool = False
) -> _Study:
    """Parse the files once, fit all models, and write the tables that need the parsed rows."""
    spark, features = output.spark, preset.features
    lines = read_exports(spark, input_path).lines
    with cached(parse_typed_rows(lines, features), fill=True) as parsed:
        valid = usable(parsed, features).drop("raw_line")
        profile = {
            "grade_counts": count_grades(parsed),
            "quarantine": get_invalid_rows(parsed, features),
        }
        (scaler, clustering), components, _ = run_concurrently(
            spark,
            lambda: _fit_scaler_and_clusters(valid, preset, use_mllib),
            lambda: fit_components(valid, features),
            lambda: output.write_all(profile),
        )
        clustered = export_clusters(
            clustering.model.assign(valid), scaler, output.path
        ).rows
    save_model(spark, clustering.model, output.path)
    id_columns = _get_line_id_columns(clustered)
    views = {
        "scaler": create_local_df(
            spark, zip(features, scaler.ranges), "feature string, iqr double"
        ),
        "centers": clustering.centers_table(spark),
        "components": components.loadings_table(spark, 3),
        "points_3d": build_component_points(
            clustered, id_columns, components, 3, bands=preset.k
        ),
        "points_2d": build_component_points(
            clustered, id_columns, components, 2, bands=preset.k
        ),
    }
    return _Study(clustering, components, clustered, views)


def _fit_scaler_and_clusters(
    rows: DataFrame, preset: Preset, use_mllib: bool
) -> tuple[RobustScaler, Clustering]:
    """Fit the scaler and K-means, concurrently when clustering unscaled features.

    The scaler is needed either way, because the output always includes scaled vectors.
    """
    fit_approx_scaler = partial(fit_robust_scaler, exact=False)
    fit_scaler = partial(
        fit_mllib_scaler if use_mllib else fit_approx_scaler, rows, preset.features
    )
    fit_clusters = partial(
        fit_mllib_kmeans if use_mllib else fit_kmeans, rows, preset.features
    )
    if preset.scale_data:
        scaler = fit_scaler()
        return scaler, fit_clusters(preset.spec(scaler))
    scaler, clustering = run_concurrently(
        rows.sparkSession, fit_scaler, partial(fit_clusters, preset.spec())
    )
    return scaler, clustering


def _write_grade_comparison(study: _Study, output: OutputFolder) -> DataFrame:
    """Write report, histogram and confusion counts from one aggregation by grade and cluster."""
    grouped = with_silhouettes(study.clustered, study.fit.model.features).groupBy(
        GRADE, "cluster"
    )
    group_stats = checkpoint(
        grouped.agg(F.count("*").alias("lines"), F.sum("silhouette").alias("sum"))
    )
    report, *_ = run_concurrently(
        output.spark,
        lambda: output.write("report", _build_report(study, group_stats)),
        lambda: output.write(
            "histogram", build_grade_cluster_histogram(group_stats, weight="lines")
        ),
        lambda: output.write(
            "confusion", group_stats.agg(*confusion_counts(weight="lines"))
        ),
    )
    return report


def _build_report(study: _Study, group_stats: DataFrame) -> DataFrame:
    model = study.fit.model
    count_exprs = grade_class_counts(weight="lines")
    totals = (
        group_stats.groupBy("cluster")
        .agg(*count_exprs, F.sum("sum").alias("silhouettes"))
        .collect()
    )
    silhouette = (
        sum(row.silhouettes for row in totals) / study.fit.n
        if len(totals) > 1
        else None
    )
    rows = [
        (cluster, *model.centers[cluster], n, n_low, n_high, study.fit.n, silhouette)
        for cluster, n, n_low, n_high, _ in sorted(totals)
    ]
    schema = "n_low bigint, n_high bigint, n_total bigint, silhouette double"
    return create_local_df(
        study.clustered.sparkSession, rows, f"{center_schema(model.features)}, {schema}"
    )
