"""A quality classifier: regularized quadratic discriminant analysis of document statistics."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.sql_text import number
from cellarscope.llm import gaussians
from cellarscope.llm.frames import AliasedFrame, lot
from cellarscope.llm.statistics import STATISTICS, statistic_exprs, with_statistics

_NAMES = tuple(STATISTICS)
# Keeps the covariances invertible when a statistic is constant across all examples.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class, with a precomputed inverse Cholesky factor.

    Attributes:
        log_weight: Log of the class prior minus half the log determinant of the covariance.
    """

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    def log_density(self) -> str:
        """Return SQL for log(prior * density), up to a constant shared by all classes."""
        mean_sql, factor_sql = (
            [number(x) for x in values] for values in (self.mean, self.inverse_factor)
        )
        distance = gaussians.squared_mahalanobis(_NAMES, mean_sql, factor_sql)
        return f"({number(self.log_weight)} - 0.5D * ({distance}))"


@dataclass(frozen=True)
class QualityModel:
    """Class densities for good and poor documents; None for a class with no training examples."""

    good: ClassDensity | None
    poor: ClassDensity | None

    def score(
        self, docs: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` (probability of being good) and ``predicted`` (1 if score >= ``threshold``).

        The score depends only on the full text, so identical texts get identical scores. A null
        text is treated as empty. A model trained without poor examples scores every text 1, and
        one trained only on poor examples scores every text 0. No shuffle is required.
        """
        aliased = AliasedFrame(docs)
        features_df = _with_vectors(aliased.frame, aliased.name(text_col))
        scored_df = features_df.withColumn("score", F.expr(self._probability()))
        scored_df = scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
        return aliased.finish(scored_df, "score", "predicted")

    def _probability(self) -> str:
        if self.poor is None or self.good is None:
            return number(self.poor is None)
        return f"1 / (1 + exp({self.poor.log_density()} - {self.good.log_density()}))"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.1,
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a Gaussian density per class, regularizing the covariances as in Friedman (1989).

    Args:
        labels: Document ids labeled 1 (good) or 0 (poor). Other labels, null ids and ids with no
            matching document are ignored. Duplicate labels count once; conflicting ones both count.
        pooling: Weight for blending each class covariance with the mean of both.
        shrinkage: Weight for shrinking the blended covariance towards its diagonal.
        max_examples: Maximum number of labels to use, sampled by a hash of the id. The sample is
            broadcast to avoid shuffling the text.
    """
    valid_df = (
        labels.select(
            labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
        )
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
    )
    # Downsample first so that the task selecting the lowest hashes does not receive every label.
    candidates_df = valid_df.filter(lot("id") * valid_df.count() < 2 * max_examples)
    sample_df = candidates_df.orderBy(lot("id"), "id", "label").limit(max_examples)
    aliased = AliasedFrame(docs)
    texts_df = aliased.frame.select(
        aliased[id_col].alias("id"), aliased[text_col].alias("text")
    )
    features_df = _with_vectors(texts_df.join(F.broadcast(sample_df), "id"), "text")
    sums = dict(
        features_df.groupBy("label")
        .agg(F.expr(gaussians.moment_sums(_NAMES)))
        .collect()
    )

    moments = {
        label: gaussians.mean_and_covariance(np.array(values), len(_NAMES))
        for label, values in sums.items()
    }
    densities = {}
    for label, (mean, covariance) in moments.items():
        pooled = np.mean(
            [class_covariance for _, class_covariance in moments.values()], axis=0
        )
        blended = (1 - pooling) * covariance + pooling * pooled
        diagonal = np.diag(shrinkage * np.diag(blended) + _MIN_VARIANCE)
        inverse_factor, log_determinant = gaussians.inverse_cholesky(
            (1 - shrinkage) * blended + diagonal
        )
        prior = sums[label][0] / sum(values[0] for values in sums.values())
        densities[label] = ClassDensity(
            mean, inverse_factor, np.log(prior) - log_determinant / 2
        )
    return QualityModel(densities.get(1), densities.get(0))


def _with_vectors(df: DataFrame, text_col: str) -> DataFrame:
    aliased = AliasedFrame(with_statistics(df, text_col))
    feature_exprs = dict(zip(_NAMES, map(F.expr, statistic_exprs(aliased))))
    return aliased.finish(aliased.frame.withColumns(feature_exprs), *_NAMES)
