"""Feature vectors packed into dense blocks for iterative model fitting.

Inlining the current centroids in a SQL expression would force Spark to replan and recompile it on
every iteration. A pass over cached blocks always runs the same job, is vectorized with NumPy, and
can be shared by many models.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import Features, vector
from cellarscope.runtime import cached, checkpoint

_BLOCK_SCHEMA = "rows bigint, dtype string, data binary"

# With at most this many tasks, subtotals go straight to the driver, saving a stage per pass.
MAX_UNSHUFFLED_SUBTOTALS = 32


@dataclass(frozen=True)
class FeatureStats:
    """Point count and per-feature mean and population variance."""

    n: int
    mean: np.ndarray
    variance: np.ndarray


@dataclass
class PointBlocks:
    """A DataFrame with one block of points per row, read by tasks as an (n, d) double array."""

    frame: DataFrame
    features: Features
    few_partitions: bool = False

    def map(
        self, func: Callable[[np.ndarray], Iterable[dict]], schema: str
    ) -> DataFrame:
        """Flat-map the blocks with ``func``, which should return a few rows per block as dicts."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for points in _deserialize_blocks(batches):
                if rows := list(func(points)):
                    yield pa.RecordBatch.from_pylist(rows)

        return self.frame.mapInArrow(map_partition, schema)

    def total(
        self, summarize: Callable[[np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum the results of ``summarize`` over all blocks into an array of the given shape.

        Each task computes a partial sum of its blocks, and these are combined element-wise.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(map(summarize, _deserialize_blocks(batches)))
            if np.ndim(sums):
                yield pa.record_batch(
                    {"cell": np.arange(sums.size), "value": sums.ravel()}
                )

        subtotals_df = self.frame.mapInArrow(sum_partition, "cell bigint, value double")
        if not self.few_partitions:
            subtotals_df = subtotals_df.groupBy("cell").agg(
                F.sum("value").alias("value")
            )
        indices, values = subtotals_df.toArrow().columns
        if not len(indices):
            return np.zeros(np.maximum(shape, 0))
        return np.bincount(indices, values).reshape(shape)

    @cached_property
    def spread(self) -> FeatureStats:
        """Feature statistics, with variances padded so rounding never underestimates them."""
        counts, sums, square_sums = self.total(_power_sums, (3, -1))
        mean = sums / counts
        mean_sq = square_sums / counts
        epsilon = 1e-12 * mean_sq
        return FeatureStats(
            int(counts.max(initial=0)), mean, np.abs(mean_sq - mean**2) + epsilon
        )


def pack_blocks(df: DataFrame, features: Features) -> PointBlocks:
    """Pack the features, which must be finite, into uncached blocks for a single pass."""
    points_df = df.select(vector(features).alias("point"))
    return PointBlocks(points_df.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA), features)


@contextmanager
def point_blocks(
    df: DataFrame, features: Features, use_all_cores: bool = False
) -> Iterator[PointBlocks]:
    """Like :func:`pack_blocks`, but cache the blocks for the duration of the context.

    Args:
        use_all_cores: Repartition the blocks if there are fewer partitions than cores.
            The shuffle is worthwhile when each pass is shared by many models.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    with ExitStack() as stack:
        blocks_df = stack.enter_context(cached(pack_blocks(df, features).frame))
        num_partitions = blocks_df.rdd.getNumPartitions()
        if use_all_cores and num_partitions < num_cores:
            # Checkpoint before repartitioning, as recomputed blocks may group rows differently.
            repartitioned_df = checkpoint(blocks_df).repartition(num_cores)
            blocks_df, num_partitions = (
                stack.enter_context(cached(repartitioned_df)),
                num_cores,
            )
        yield PointBlocks(
            blocks_df, features, num_partitions <= MAX_UNSHUFFLED_SUBTOTALS
        )


def to_point_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a column-major (n, d) array."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.asfortranarray(values.reshape(len(vectors), -1))


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_point_matrix(batch["point"])
        block = {
            "rows": len(points),
            "dtype": points.dtype.str,
            "data": points.tobytes("F"),
        }
        yield pa.RecordBatch.from_pylist([block])


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_rows, dtype, data in zip(batch["rows"], batch["dtype"], batch["data"]):
            values = np.frombuffer(data.as_buffer(), dtype.as_py())
            yield values.reshape(num_rows.as_py(), -1, order="F").astype(float)


def _power_sums(points: np.ndarray) -> np.ndarray:
    count = np.full(points.shape[1], len(points))
    return np.stack([count, points.sum(axis=0), np.square(points).sum(axis=0)])
