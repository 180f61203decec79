"""Model selection for k-means: number of clusters, scaling, features and initialization."""

from collections.abc import Iterator, Mapping
from functools import partial
from threading import Lock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarscope.functions.grades import grade_class_counts
from cellarscope.operators.agreement import adjusted_rand_index, model_joint_counts
from cellarscope.operators.blocks import point_blocks
from cellarscope.operators.features import usable
from cellarscope.operators.kmeans import (
    Clustering,
    center_schema,
    fit_each_k,
    fit_many,
    refine,
    refine_as_completed,
)
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec, choose_starts
from cellarscope.operators.silhouette import model_silhouettes
from cellarscope.operators.subset_search import rank_feature_subsets
from cellarscope.plans.inputs import load_style_model, read_valid_samples
from cellarscope.plans.presets import SUPPORTED_K, UNSUPPORTED_K_MESSAGE, Preset
from cellarscope.runtime import (
    cached,
    collect_bounded,
    run_concurrently,
    new_run_dir,
    create_local_df,
)
from cellarscope.schema import MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import OutputFolder

MAX_SETTINGS = 10_000

_FIT_SCHEMA = "n_total bigint, cost double"
_SWEEP_SCHEMA = f"setting_id bigint, {center_schema(MEASUREMENTS)}, {_FIT_SCHEMA}, silhouette double"


def run_sweep(samples: DataFrame, settings: DataFrame, output_dir: str) -> DataFrame:
    """Run a resumable hyperparameter sweep and return both existing and new results.

    The samples are read once, and settings with the same features share passes over the data. Each
    fit is appended to ``results`` as soon as it converges, so a rerun with the same ``output_dir``
    skips it. Settings with an unsupported k are written to ``refused_settings``. Centers are in the
    model's feature space. Silhouette scores use unscaled features to be comparable across settings.
    """
    spark = samples.sparkSession
    output = OutputFolder(spark, output_dir)
    is_supported = F.col("k").isin(*SUPPORTED_K)
    rejected = settings.filter(~is_supported).withColumn(
        "reason", F.lit(UNSUPPORTED_K_MESSAGE)
    )
    output.write("refused_settings", rejected)

    results = output.table("results")
    results.declare(StructType.fromDDL(_SWEEP_SCHEMA))
    pending = settings.filter(is_supported).join(
        results.read(), "setting_id", "left_anti"
    )
    presets_by_features = {}
    for row in collect_bounded(pending, MAX_SETTINGS, "settings"):
        preset = Preset(row.k, row.scale_data, row.select_features)
        presets_by_features.setdefault(preset.features, {})[row.setting_id] = preset
    write_lock = Lock()

    def fit_and_append(measurements: DataFrame, features: tuple[str, ...]) -> None:
        for rows in _fit_settings(
            usable(measurements, features), features, presets_by_features[features]
        ):
            with write_lock:
                results.append(
                    create_local_df(spark, rows, _SWEEP_SCHEMA),
                    batch_id=results.writes(),
                )

    if presets_by_features:
        with cached(samples.select(*MEASUREMENTS), fill=True) as measurements:
            run_concurrently(
                spark,
                *[
                    partial(fit_and_append, measurements, features)
                    for features in presets_by_features
                ],
            )
    return results.read()


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers, cost and silhouette score for every preset in ``run_settings``."""
    samples = read_table(spark, data_dir, "lab_samples")
    settings = read_table(spark, data_dir, "run_settings")
    return run_sweep(samples, settings, new_run_dir(spark, "sweep"))


def elbow_curve(spark: SparkSession, data_dir: str, max_k: int = 7) -> DataFrame:
    """Return the centers and cost for each k from 1 to ``max_k``.

    The elbow is the k whose cost lies farthest below the line from the first cost to the last.
    """
    with point_blocks(read_valid_samples(spark, data_dir), SELECTED_FEATURES) as blocks:
        fits = fit_each_k(blocks, max_k)
    costs = np.array([fit.cost for fit in fits])
    elbow_k = 1 + int(np.argmax(np.linspace(costs[0], costs[-1], max_k) - costs))
    rows = [
        (k, *cluster_row, fit.n, fit.cost, k == elbow_k)
        for k, fit in enumerate(fits, start=1)
        for cluster_row in fit.rows()
    ]
    schema = (
        f"k int, {center_schema(SELECTED_FEATURES)}, {_FIT_SCHEMA}, is_elbow boolean"
    )
    return create_local_df(spark, rows, schema)


def kmeans_seed_stability(
    spark: SparkSession, data_dir: str, k: int = 7, starts: int = 5
) -> DataFrame:
    """Fit with several seeds and compare each fit to the lowest-cost one by adjusted Rand index."""
    specs = [KMeansSpec(k, seed, draws=1) for seed in range(1, starts + 1)]
    with point_blocks(read_valid_samples(spark, data_dir), SELECTED_FEATURES) as blocks:
        fits = fit_many(blocks, specs)
        best_fit = min(fits, key=lambda fit: fit.cost)
        contingency_tables = model_joint_counts(
            blocks, [fit.model for fit in fits], best_fit.model
        )
    rows = [
        (
            spec.seed,
            *cluster_row,
            fit.n,
            fit.cost,
            fit is best_fit,
            adjusted_rand_index(contingency),
        )
        for spec, fit, contingency in zip(specs, fits, contingency_tables)
        for cluster_row in fit.rows()
    ]
    schema = f"seed int, {center_schema(SELECTED_FEATURES)}, {_FIT_SCHEMA}"
    return create_local_df(spark, rows, f"{schema}, is_best boolean, agreement double")


def feature_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 2047 non-empty measurement subsets by how well their clusters match the grades."""
    samples = read_valid_samples(spark, data_dir, MEASUREMENTS)
    ranking = rank_feature_subsets(samples, fit_robust_scaler(samples, MEASUREMENTS))
    return ranking.withColumn(
        "selected", F.col("features") == ",".join(SELECTED_FEATURES)
    )


def scaling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grade classes per (raw, scaled) cluster pair, using the same two initial centers."""
    samples = read_valid_samples(spark, data_dir)
    style_model = load_style_model(spark, data_dir, 2)
    initial_models = [
        style_model,
        style_model.scaled_by(fit_robust_scaler(samples, SELECTED_FEATURES)),
    ]
    with point_blocks(samples, SELECTED_FEATURES) as blocks:
        fits = refine(blocks, initial_models)
    cluster_columns = ["raw_cluster", "scaled_cluster"]
    for column, fit in zip(cluster_columns, fits):
        samples = fit.model.assign(samples).withColumnRenamed("cluster", column)
    return samples.groupBy(*cluster_columns).agg(*grade_class_counts())


def _fit_settings(
    samples: DataFrame, features: tuple[str, ...], settings: Mapping[int, Preset]
) -> Iterator[list[tuple]]:
    """Fit each distinct preset and yield batches of per-setting result rows in completion order."""
    presets = list(dict.fromkeys(settings.values()))
    needs_scaler = any(preset.scale_data for preset in presets)
    scaler = fit_robust_scaler(samples, features) if needs_scaler else None
    with point_blocks(samples, features, use_all_cores=True) as blocks:
        initial_models = choose_starts(
            blocks, [preset.spec(scaler) for preset in presets]
        )
        for fits in refine_as_completed(blocks, initial_models, refill=True):
            silhouettes = model_silhouettes(
                blocks, [fit.model for fit in fits.values()]
            )
            yield [
                (setting_id, *row, silhouette)
                for (index, fit), silhouette in zip(fits.items(), silhouettes)
                for setting_id, preset in settings.items()
                if preset == presets[index]
                for row in _iter_center_rows(fit)
            ]


def _iter_center_rows(fit: Clustering) -> Iterator[tuple]:
    for cluster, *center, cluster_size in fit.rows():
        coordinates = map(dict(zip(fit.model.features, center)).get, MEASUREMENTS)
        yield cluster, *coordinates, cluster_size, fit.n, fit.cost
