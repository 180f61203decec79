"""Quality filtering: fixed thresholds, then robust outlier detection per language and source.

The minimum covariance determinant (MCD) estimate is the mean and covariance of the most compact
subset of a group's documents, so outliers cannot inflate it. It is approximated with the
concentration steps of Rousseeuw and Van Driessen (1999): select the documents closest to the
current estimate, then refit on them.

Each step is one aggregation over all documents in all groups. It sums moments per *ring*, a narrow
distance bin, and the innermost rings form the new subset. Rings are narrowest at the previous
subset's boundary, where the next boundary will fall, and the boundary ring gets a fractional weight.
A group's documents are never gathered into a single task, and the estimates stay in a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.llm import gaussians
from cellarscope.llm.frames import AliasedFrame
from cellarscope.llm.statistics import STATISTICS, statistic_exprs
from cellarscope.operators.joins import GroupTable
from cellarscope.operators.quantiles import QUARTILE_LEVELS, exact_quartiles
from cellarscope.runtime import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The smallest difference in each statistic that is meaningful for quality. Its square is added to
# each variance: most prose has no symbols or repeated lines, so the unregularised covariance would
# be singular and a single occurrence would make a text an outlier.
RESOLUTION = {
    "word_length": 0.06,
    "symbols": 0.03,
    "capitals": 0.04,
    "marks": 0.04,
    "digits": 0.08,
    "variety": 0.02,
    "repeated_words": 0.15,
    "repeated_lines": 0.15,
}

_NAMES = tuple(STATISTICS)
_N_FEATURES = len(_NAMES)
_RIDGE = np.diag([RESOLUTION[name] ** 2 for name in _NAMES])
_GRID_STEP = min(RESOLUTION.values()) / 4
_REWEIGHTING_QUANTILE = 0.975
_FINEST_RING, _RINGS_PER_UNIT = 1e-4, 4
_ESTIMATE_SCHEMA = "center array<double>, triangle array<double>, log_determinant double, radius double"


@dataclass(frozen=True)
class OutlierModel:
    """Robust mean and covariance estimates for groups of documents.

    Attributes:
        estimates: One row per ``group`` with its size ``n_total``, ``center``, inverse Cholesky
            factor ``triangle`` and ``log_determinant``.
        group_cols: The grouping columns.
    """

    estimates: GroupTable
    group_cols: Sequence[str]

    def flag(self, doc_stats: DataFrame, tail: float = 1e-4) -> DataFrame:
        """Add ``base_failed``, the Mahalanobis ``distance`` and the ``kept`` flag.

        A document fails the base rules if it has fewer than ten words (including null and empty
        texts) or more than 20% of its words are in repeated windows. Otherwise it is kept unless
        its distance exceeds the ``1 - tail`` quantile expected for normally distributed data.
        Groups without an estimate fall back to the next broader group: the language, then the
        corpus. If no estimate exists, the distance is null and only the base rules apply.

        Args:
            doc_stats: Documents with the count columns from ``with_statistics``.
        """
        rows = AliasedFrame(doc_stats)
        scored = _with_vectors(rows, self.group_cols)
        scored = scored.withColumn("distance", F.lit(None).cast("double"))
        columns = scored.columns
        for level in range(len(self.group_cols) + 1):
            keyed = scored.withColumn("group", F.col("groups")[level])
            with_estimates = self.estimates.attach(keyed, keep_others=True)
            distance = F.coalesce("distance", F.sqrt(_squared_mahalanobis()))
            scored = with_estimates.withColumn("distance", distance).select(columns)
        threshold = gaussians.chi_square_quantile(1 - tail, _N_FEATURES) ** 0.5
        is_inlier = F.coalesce(F.col("distance") <= threshold, F.lit(True))
        flagged = scored.withColumn("kept", ~F.col("base_failed") & is_inlier)
        return rows.finish(flagged, "base_failed", "kept", "distance")


def fit_outlier_model(
    doc_stats: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    min_documents: int = 40,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> OutlierModel:
    """Fit a reweighted MCD estimate per group, using all documents that pass the base rules.

    Estimates are initialised from each statistic's median and interquartile range. Null is a valid
    group value, duplicate rows are all counted, and documents at equal distances get equal weight.

    Args:
        doc_stats: Documents with the count columns from ``with_statistics``.
        group_cols: Grouping columns. Every prefix of them also forms groups, as in a rollup.
        support: Fraction of each group used for the estimate; the rest may be arbitrary outliers.
        min_documents: Minimum size for a group to get its own estimate.
        tolerance: Iteration stops once no log determinant changes by more than this.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("The support must be between 0.5 and 1")
    valid_docs = _with_vectors(AliasedFrame(doc_stats), group_cols).filter(
        "NOT base_failed"
    )
    vectors = checkpoint(valid_docs.select("groups", *_NAMES))
    vectors = vectors.select(F.explode("groups").alias("group"), *_NAMES)

    estimates = _init_from_quartiles(vectors, support, min_documents)
    for _ in range(max_steps):
        estimates = _run_mcd_step(
            vectors, estimates, F.col("radius"), partial(_concentrate, support)
        )
        if (estimates.frame.agg(F.max("change")).first()[0] or 0) <= tolerance:
            break
    cutoff = F.lit(gaussians.chi_square_quantile(_REWEIGHTING_QUANTILE, _N_FEATURES))
    return OutlierModel(
        _run_mcd_step(vectors, estimates, cutoff, _reweight), tuple(group_cols)
    )


def _with_vectors(rows: AliasedFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the statistics, ``base_failed``, and the group keys from most to least specific."""
    values = F.array(*[rows[column].cast("string") for column in group_cols]).cast(
        "array<string>"
    )
    keys = [F.to_json(F.slice(values, 1, n)) for n in range(len(group_cols), -1, -1)]
    n_words = rows["n_words"]
    n_repeats = rows["n_repeat_words"]
    return rows.frame.withColumns(
        {
            **dict(zip(_NAMES, map(F.expr, statistic_exprs(rows)))),
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeats > MAX_REPEAT_PERCENT * n_words),
            "groups": F.array(*keys),
        }
    )


def _squared_mahalanobis() -> Column:
    center = [f"center[{i}]" for i in range(_N_FEATURES)]
    lower_triangle = [
        f"triangle[{i}]" for i in range(_N_FEATURES * (_N_FEATURES + 1) // 2)
    ]
    return F.expr(gaussians.squared_mahalanobis(_NAMES, center, lower_triangle))


def _init_from_quartiles(
    vectors: DataFrame, support: float, min_documents: int
) -> GroupTable:
    # Round to a grid so that even the largest group has only a few distinct values to rank.
    rounded = vectors.withColumns(
        {name: F.rint(F.col(name) / _GRID_STEP) * _GRID_STEP for name in _NAMES}
    )
    quartiles = [
        F.array(
            *[
                F.max(F.when(F.col("feature") == name, F.col(q)))
                for q in QUARTILE_LEVELS
            ]
        )
        for name in _NAMES
    ]
    by_group = exact_quartiles(rounded, _NAMES, ["group"]).groupBy("group")
    groups = by_group.agg(
        F.max("n").alias("n_total"),
        F.array(*quartiles).alias("figures"),
        F.lit(gaussians.chi_square_quantile(min(support, 0.999), _N_FEATURES)).alias(
            "radius"
        ),
        F.lit(float("inf")).alias("log_determinant"),
    )
    return _compute_estimates(
        groups.filter(F.col("n_total") >= min_documents), _initial_estimate
    )


def _run_mcd_step(
    vectors: DataFrame, estimates: GroupTable, radius: Column, estimator
) -> GroupTable:
    """Sum moments per ring, numbered outward from 0 at ``radius``, and refit with ``estimator``."""
    log_ratio = F.log(F.greatest(_squared_mahalanobis() / radius, F.lit(1e-9)))
    ring = F.floor(F.asinh(log_ratio / _FINEST_RING) * _RINGS_PER_UNIT).cast("double")
    passthrough = [
        F.first(name).alias(name) for name in ("n_total", "radius", "log_determinant")
    ]
    rings = (
        estimates.attach(vectors)
        .groupBy("group", ring.alias("ring"))
        .agg(F.expr(gaussians.moment_sums(_NAMES)).alias("sums"), *passthrough)
    )
    ring_stats = F.sort_array(F.collect_list(F.array_prepend("sums", F.col("ring"))))
    return _compute_estimates(
        rings.groupBy("group").agg(ring_stats.alias("figures"), *passthrough), estimator
    )


def _compute_estimates(groups: DataFrame, estimator) -> GroupTable:
    @F.arrow_udf(_ESTIMATE_SCHEMA)
    def apply_estimator(group_stats: pa.Array, radii: pa.Array) -> pa.Array:
        estimates = []
        for stats, radius in zip(group_stats, radii.to_pylist()):
            matrix = stats.values.flatten().to_numpy().reshape(len(stats), -1)
            center, covariance, radius = estimator(matrix, radius)
            estimates.append(
                (center, *gaussians.inverse_cholesky(covariance + _RIDGE), radius)
            )
        names = ["center", "triangle", "log_determinant", "radius"]
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in zip(*estimates)], names
        )

    estimated = groups.withColumn("next", apply_estimator("figures", "radius"))
    change = F.abs(F.col("log_determinant") - F.col("next.log_determinant")).alias(
        "change"
    )
    return GroupTable(
        estimated.select("group", "n_total", "next.*", change), "group", F.lit(2)
    )


def _initial_estimate(
    quartiles: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, float]:
    q1, median, q3 = quartiles.T
    return median.copy(), np.diag(((q3 - q1) / 1.349) ** 2), radius


def _concentrate(
    support: float, rings: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, float]:
    ring_ids, counts = rings[:, 0], rings[:, 1]
    remaining = np.ceil(support * counts.sum()) - (np.cumsum(counts) - counts)
    weights = np.clip(remaining / counts, 0, 1)
    center, covariance = gaussians.mean_and_covariance(
        weights @ rings[:, 1:], _N_FEATURES
    )
    last = np.flatnonzero(weights)[-1]
    boundary_log_ratio = _FINEST_RING * np.sinh(
        (ring_ids[last] + weights[last]) / _RINGS_PER_UNIT
    )
    radius = max(radius * np.exp(boundary_log_ratio), 1e-6)
    return (
        center,
        covariance * gaussians.consistency_factor(support, _N_FEATURES),
        radius,
    )


def _reweight(rings: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, float]:
    inlier_sums = rings[rings[:, 0] < 0, 1:].sum(axis=0)
    center, covariance = gaussians.mean_and_covariance(inlier_sums, _N_FEATURES)
    return (
        center,
        covariance * gaussians.consistency_factor(_REWEIGHTING_QUANTILE, _N_FEATURES),
        radius,
    )
