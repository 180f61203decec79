"""Score the feed with a model that is refitted whenever drift is detected.

Each batch is split into *slices* by ``sent_at`` month. A slice is scored with the current model and
then added to its drift statistics, however late or small it is; months are never finalized. After
each slice, three spans are checked for drift: the slice itself, the slices since the last span that
was large enough to evaluate, and everything since the last fit. The first detects sudden drift and
the last gradual drift. The scaler and centers are refitted on the shortest span that has drifted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellarscope.functions.periods import month_start
from cellarscope.operators.assignment import ClusterModel
from cellarscope.operators.features import usable
from cellarscope.operators.kernels import squared_distances
from cellarscope.operators.kmeans import Clustering, fit_kmeans
from cellarscope.operators.scaling import fit_robust_scaler
from cellarscope.operators.seeding import KMeansSpec
from cellarscope.plans.inputs import read_valid_samples
from cellarscope.runtime import new_run_dir
from cellarscope.schema import SELECTED_FEATURES
from cellarscope.sources.catalog import stream_table
from cellarscope.sources.journal import StoredTable
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.monthly import MONTH_COLUMN, MonthlyJob


@dataclass(frozen=True)
class DriftRule:
    """Thresholds for drift detection.

    Attributes:
        max_gain: Clusters have shifted if recentering them would reduce the cost by more than
            this fraction, after allowing for sampling noise.
        max_cost_ratio: Clusters have widened if the mean cost per message exceeds the mean cost
            at fit time by this factor.
        min_messages: Evaluation is deferred until this many valid messages have accumulated.
    """

    max_gain: float = 0.01
    max_cost_ratio: float = 1.5
    min_messages: int = 200

    def has_drifted(self, clustering: Clustering, fitted_mean_cost: float) -> bool:
        """Return whether a span's statistics under the current model warrant a refit."""
        if clustering.n < self.min_messages:
            return False
        # Even without drift, recentering k clusters of n messages saves about k / n of the cost.
        noise_margin = 3 * clustering.model.k / clustering.n
        centers_shifted = (
            clustering.gain > (self.max_gain + noise_margin) * clustering.cost
        )
        return (
            centers_shifted
            or clustering.mean_cost > self.max_cost_ratio * fitted_mean_cost
        )


DEFAULT_DRIFT_RULE = DriftRule()


@dataclass
class _Span:
    """Consecutive slices starting at a given batch and month, with their totals under the model.

    Attributes:
        totals: Message count, cost and coordinate sums per cluster.
    """

    batch_id: int
    month: str
    totals: list[list[float]]

    def extended(self, next_span: "_Span") -> "_Span":
        return _Span(
            self.batch_id, self.month, np.add(self.totals, next_span.totals).tolist()
        )


@dataclass
class _Version:
    """A model version with its mean cost at fit time and the drift statistics collected since."""

    number: int
    model: ClusterModel
    mean_cost: float
    unjudged: _Span | None = None
    since_fit: _Span | None = None

    def find_drift(self, latest: _Span, rule: DriftRule) -> _Span | None:
        """Add a slice to the drift statistics and return the shortest drifted span, if any."""
        recent = self.unjudged.extended(latest) if self.unjudged else latest
        self.since_fit = self.since_fit.extended(latest) if self.since_fit else latest
        self.unjudged = recent if self._figures(recent).n < rule.min_messages else None
        spans = latest, recent, self.since_fit
        return next(
            (s for s in spans if rule.has_drifted(self._figures(s), self.mean_cost)),
            None,
        )

    def to_dict(self) -> dict:
        spans = [span and vars(span) for span in (self.unjudged, self.since_fit)]
        model = self.model.to_dict()
        return {
            "number": self.number,
            "model": model,
            "mean_cost": self.mean_cost,
            "spans": spans,
        }

    @classmethod
    def from_dict(cls, state: dict) -> "_Version":
        spans = [span and _Span(**span) for span in state["spans"]]
        model = ClusterModel.from_dict(state["model"])
        return cls(state["number"], model, state["mean_cost"], *spans)

    def _figures(self, span: _Span) -> Clustering:
        return Clustering.from_totals(self.model, np.array(span.totals))


def start_adaptive_scoring(
    messages: DataFrame,
    initial_fit: Clustering,
    output_dir: str,
    interval: str | None = None,
    rule: DriftRule = DEFAULT_DRIFT_RULE,
) -> StreamingQuery:
    """Append each message to ``scored`` once, with its ``model_version``, cluster and distance.

    The ``messages`` table stores features for refitting, and the ``models`` journal records the
    versions each batch used. ``initial_fit`` is version 1 unless ``output_dir`` has saved state.
    """
    return _build_job(messages, initial_fit, output_dir, rule).start(interval)


def replay_adaptive_scoring(
    messages: DataFrame,
    initial_fit: Clustering,
    output_dir: str,
    rule: DriftRule = DEFAULT_DRIFT_RULE,
) -> DataFrame:
    """Replay an unordered backlog month by month and return the ``scored`` table."""
    job = _build_job(messages, initial_fit, output_dir, rule)
    job.replay()
    return job.output.read("scored")


def stream_refit_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with a scaled two-cluster model initially fitted on the stored samples."""
    initial_fit = _fit_scaled(
        read_valid_samples(spark, data_dir), SELECTED_FEATURES, k=2
    )
    feed_df = stream_table(spark, data_dir, "lab_arrivals")
    return replay_adaptive_scoring(feed_df, initial_fit, new_run_dir(spark, "scored"))


def _build_job(
    messages: DataFrame, initial_fit: Clustering, output_dir: str, rule: DriftRule
) -> MonthlyJob:
    output = OutputFolder(messages.sparkSession, output_dir)
    history_table = output.table("messages")
    journal = output.journal("models")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.append(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        versions = [
            _Version.from_dict(journal.latest(before_batch=batch_id)["versions"][-1])
        ]
        segments = []
        while refit := _refit_on_drift(
            versions[-1], batch_df, batch_id, history_table, rule
        ):
            drift_month, next_version = refit
            segments.append(batch_df.filter(F.col(MONTH_COLUMN) <= drift_month))
            batch_df = batch_df.filter(F.col(MONTH_COLUMN) > drift_month)
            versions.append(next_version)
        scored_df = reduce(
            DataFrame.unionByName, map(_score, [*segments, batch_df], versions)
        )
        output.table("scored").append(scored_df, batch_id)
        journal.add(
            {
                "batch_id": batch_id,
                "versions": [version.to_dict() for version in versions],
            }
        )

    if not journal.count():
        initial_version = _Version(1, initial_fit.model, initial_fit.mean_cost)
        journal.add({"batch_id": -1, "versions": [initial_version.to_dict()]})
    month_col = month_start("sent_at").alias(MONTH_COLUMN)
    features_df = messages.select(
        "message_id", "sample_id", month_col, *initial_fit.model.features
    )
    return MonthlyJob(features_df, process_batch, output)


def _fit_scaled(rows: DataFrame, features: Sequence[str], k: int) -> Clustering:
    return fit_kmeans(
        rows, features, KMeansSpec(k, scaler=fit_robust_scaler(rows, features))
    )


def _refit_on_drift(
    current_version: _Version,
    batch_df: DataFrame,
    batch_id: int,
    history_table: StoredTable,
    rule: DriftRule,
) -> tuple[date, _Version] | None:
    """Check slices in order and return the month and new version of the first refit, if any."""
    model = current_version.model
    for month, totals in _aggregate_by_month(usable(batch_df, model.features), model):
        span = current_version.find_drift(
            _Span(batch_id, str(month), totals.tolist()), rule
        )
        if span is None:
            continue
        drifted_df = history_table.read().filter(
            f"(batch_id > {span.batch_id} OR {MONTH_COLUMN} >= DATE '{span.month}')"
            f" AND (batch_id < {batch_id} OR {MONTH_COLUMN} <= DATE '{month}')"
            f" AND batch_id >= {span.batch_id}"
        )
        fit = _fit_scaled(usable(drifted_df, model.features), model.features, model.k)
        # Cluster IDs cannot be preserved if there are fewer distinct messages than clusters.
        if fit.model.k == model.k:
            aligned_model = _align_cluster_ids(fit.model, model.raw_centers())
            return month, _Version(
                current_version.number + 1, aligned_model, fit.mean_cost
            )
    return None


def _align_cluster_ids(
    new_model: ClusterModel, previous_centers: np.ndarray
) -> ClusterModel:
    """Relabel clusters to match the previous centers (in unscaled units), closest pairs first."""
    distances = squared_distances(
        new_model.centers, new_model.coordinates(previous_centers)
    )
    previous_to_new = np.empty(new_model.k, int)
    for _ in range(new_model.k):
        previous_id, new_id = np.unravel_index(distances.argmin(), distances.shape)
        previous_to_new[previous_id] = new_id
        distances[previous_id, :] = distances[:, new_id] = np.inf
    return new_model.with_centers(new_model.centers[previous_to_new])


def _aggregate_by_month(
    rows: DataFrame, model: ClusterModel
) -> list[tuple[date, np.ndarray]]:
    """Compute monthly per-cluster totals in a single aggregation, sorted by month."""
    if not model.k:
        return []
    grouped = model.assign(rows).groupBy(MONTH_COLUMN, "cluster")
    totals_df = grouped.agg(
        F.count("*"), F.sum("sq_distance"), F.array(*map(F.sum, model.features))
    )
    totals_by_month = {}
    for month, cluster, n, cost, sums in totals_df.collect():
        cluster_totals = totals_by_month.setdefault(
            month, np.zeros((model.k, 2 + len(sums)))
        )
        cluster_totals[cluster] = n, cost, *model.coordinates(np.array(sums))
    return sorted(totals_by_month.items())


def _score(messages: DataFrame, version: _Version) -> DataFrame:
    versioned_df = messages.withColumn("model_version", F.lit(version.number))
    return version.model.score(versioned_df).drop(*version.model.features)
