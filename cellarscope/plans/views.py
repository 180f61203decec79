"""Tables for plotting: points, facets, colours, and summaries small enough to render."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.grades import grade_band, grade_partition_key
from cellarscope.operators.components import Components, fit_components
from cellarscope.operators.features import usable
from cellarscope.operators.histogram import density_grid
from cellarscope.operators.quantiles import approximate_quartiles
from cellarscope.operators.ranking import extremes_per_group, sample_per_group
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.plans.inputs import (
    assign_samples_to_styles,
    load_style_model,
    read_styles,
    build_style_model,
    read_valid_samples,
)
from cellarscope.runtime import run_concurrently, new_run_dir, create_local_df
from cellarscope.schema import GRADE, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import OutputFolder

# The x, y and z axes of the raw-feature view. A feature may be used for more than one axis.
FEATURE_AXES = ("volatile_acidity", "volatile_acidity", "free_sulfur_dioxide")


def build_component_points(
    clustered: DataFrame,
    id_columns: Sequence[str],
    components: Components,
    dimensions: int,
    bands: int = 2,
) -> DataFrame:
    """Return each row's ids, component scores, grade, ``cluster`` and ``band``."""
    score_columns = list(components.scores(dimensions))
    return components.project(clustered, dimensions).select(
        *id_columns, *score_columns, GRADE, "cluster", grade_band(bands).alias("band")
    )


def build_raw_feature_points(
    clustered: DataFrame,
    id_columns: Sequence[str],
    axes: Sequence[str] = FEATURE_AXES,
    bands: int = 2,
) -> DataFrame:
    """Select the ids, three measurements as ``x``, ``y`` and ``z``, grade, cluster and band."""
    coordinates = [
        F.col(name).alias(axis) for axis, name in zip("xyz", axes, strict=True)
    ]
    return clustered.select(
        *id_columns, *coordinates, GRADE, "cluster", grade_band(bands).alias("band")
    )


def write_grade_facets(points: DataFrame, output_dir: str) -> DataFrame:
    """Write 2-D points with a finite grade to ``facets``, partitioned by grade.

    Returns summary statistics for each grade and cluster.
    """
    facets = (
        usable(points, [GRADE]).withColumn(GRADE, grade_partition_key()).drop("band")
    )
    written = OutputFolder(points.sparkSession, output_dir).write(
        "facets", facets, [GRADE]
    )
    agg_exprs = [
        agg_func(axis).alias(f"{axis}_{name}")
        for axis in ("pc1", "pc2")
        for name, agg_func in (("min", F.min), ("mean", F.avg), ("max", F.max))
    ]
    return written.groupBy(GRADE, "cluster").agg(F.count("*").alias("n"), *agg_exprs)


def pca_points_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid samples onto three principal components, with two clusters and two bands."""
    return _project_samples(spark, data_dir, 3)


def pca_points_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid samples onto two principal components, with two clusters and two bands."""
    return _project_samples(spark, data_dir, 2)


def aligned_points_2d(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Build 2-D points for k clusters and bands from separately stored scores and assignments.

    The two tables are joined on ``sample_id``, so the result does not depend on row order.
    """
    output = OutputFolder(spark, new_run_dir(spark, "aligned-points"))

    def write_scores() -> DataFrame:
        samples = read_valid_samples(spark, data_dir)
        projected = fit_components(samples, SELECTED_FEATURES).project(samples, 2)
        return output.write("scores", projected.select("sample_id", "pc1", "pc2"))

    def write_assignments() -> DataFrame:
        clustered = assign_samples_to_styles(spark, data_dir, k)
        return output.write(
            "assignments", clustered.select("sample_id", GRADE, "cluster")
        )

    scores, assignments = run_concurrently(spark, write_scores, write_assignments)
    return scores.join(assignments, "sample_id").withColumn("band", grade_band(k))


def pca_grade_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2-D PCA facets and summarise their scores by grade and cluster."""
    return write_grade_facets(
        pca_points_2d(spark, data_dir), new_run_dir(spark, "facets")
    )


def feature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sample's three raw-feature coordinates, scaled-space cluster and band."""
    samples = read_valid_samples(spark, data_dir)
    model = load_style_model(spark, data_dir, 2).scaled_by(
        fit_robust_scaler(samples, SELECTED_FEATURES)
    )
    return build_raw_feature_points(model.assign(samples), ["sample_id"])


def attach_cluster_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sample with the name, colour and cluster size of its nearest style."""
    styles = read_styles(spark, data_dir)
    clustered = build_style_model(styles).assign(read_valid_samples(spark, data_dir))
    style_rows = [
        (cluster, style.center_id, style.style) for cluster, style in enumerate(styles)
    ]
    cluster_sizes = clustered.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    # Safe to broadcast: there is one row per style, and the style count was validated on read.
    attributes = (
        create_local_df(
            spark, style_rows, "cluster int, center_id bigint, style string"
        )
        .join(read_table(spark, data_dir, "center_colors"), "center_id", "left")
        .join(F.broadcast(cluster_sizes), "cluster", "left")
    )
    return clustered.join(F.broadcast(attributes), "cluster", "left").select(
        "sample_id", "cluster", "style", "red", "green", "blue", "cluster_size"
    )


def pca_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the 2-D points into a 100 by 100 grid and count them by cluster and band."""
    return density_grid(
        pca_points_2d(spark, data_dir), "pc1", "pc2", by=["cluster", "band"]
    )


def scatter_point_sample(
    spark: SparkSession, data_dir: str, per_grade: int = 500
) -> DataFrame:
    """Return a weighted sample of 2-D points, stratified by grade to keep rare grades visible."""
    samples = read_valid_samples(spark, data_dir)
    sampled = sample_per_group(usable(samples, [GRADE]), GRADE, "sample_id", per_grade)
    points = fit_components(samples, SELECTED_FEATURES).project(sampled, 2)
    return points.select(
        grade_partition_key().alias(GRADE),
        "draw_no",
        "sample_id",
        "pc1",
        "pc2",
        "weight",
    )


def cluster_extremes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each style's nearest and farthest samples, ranked by distance to its centre."""
    clustered = assign_samples_to_styles(spark, data_dir)
    ranked = extremes_per_group(clustered, "cluster", "sq_distance", "sample_id", count)
    kind = F.when(F.col("largest"), "farthest").otherwise("nearest").alias("kind")
    return ranked.select("cluster", kind, "rank_no", "sample_id", GRADE, "sq_distance")


def cluster_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles of every selected feature for each style."""
    clustered = assign_samples_to_styles(spark, data_dir)
    return approximate_quartiles(clustered, SELECTED_FEATURES, ["cluster"]).drop("iqr")


def _project_samples(spark: SparkSession, data_dir: str, dimensions: int) -> DataFrame:
    components = fit_components(read_valid_samples(spark, data_dir), SELECTED_FEATURES)
    clustered = assign_samples_to_styles(spark, data_dir, 2)
    return build_component_points(clustered, ["sample_id"], components, dimensions)
